"""Reading named tables from a folder of Parquet tables, and shard ranges of sharded tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import ensure_utc
from tessera.sources.store import HadoopPath


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_files(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file name pattern of the files that hold table ``name``, for readers that watch a folder."""
    path = table_path(root, name)
    return (path, "*") if HadoopPath(spark, path).is_folder() else (root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a named table. Column pruning and filters reach the Parquet reader through Catalyst.

    ``schema`` narrows the read to a subset of (nested) fields; the Parquet reader then decodes only those
    leaves, which also covers fields behind repeated records that Catalyst cannot prune on its own.
    """
    ensure_utc(spark)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def scan_shards(df: DataFrame, lo: str, hi: str, suffix_col: str = "table_suffix") -> DataFrame:
    """Rows whose shard suffix lies in ``[lo, hi]``, compared as strings.

    Comparing as strings keeps ranges such as ``'20170631'`` (not a real date) meaningful. When the table
    is stored partitioned by the suffix column this filter prunes whole partitions.
    """
    return df.filter(F.col(suffix_col).between(F.lit(lo), F.lit(hi)))


def contains_id(arr: Column, value: int, field: str = "id") -> Column:
    """True when an array of structs holds an element whose ``field`` equals ``value``; false for null/empty."""
    return F.coalesce(F.array_contains(arr.getField(field), F.lit(value)), F.lit(False))
