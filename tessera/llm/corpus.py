"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir, ship_package


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text columns alone, so that no other column can clash; a null text becomes the empty text."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def hash_share(col: Column, share: float) -> Column:
    """True for a repeatable share of the values of ``col``, picked by their hash."""
    return F.pmod(F.xxhash64(col.cast("string"), F.lit("share")), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder below the shared one and read back, which cuts its lineage.

    The files outlive any executor, so a lost machine costs only its own tasks. Unlike a checkpoint, a written
    table computes its rows once.
    """
    path = f"{shared_dir(df.sparkSession)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers."""
    ship_package(spark)
