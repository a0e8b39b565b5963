"""File sources and sinks: folders of binary files, JSON lines in and out."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Leading bytes ("magic numbers") of the accepted image formats.
PNG_MAGIC = bytes([0x89, 0x50, 0x4E, 0x47, 0x0D, 0x0A, 0x1A, 0x0A])
JPEG_MAGIC = bytes([0xFF, 0xD8, 0xFF])


def image_kind(content) -> F.Column:
    """'png' or 'jpeg' from a file's leading bytes, NULL for anything else."""
    c = F.col(content) if isinstance(content, str) else content
    return (F.when(F.substring(c, 1, len(PNG_MAGIC)) == F.lit(PNG_MAGIC), "png")
            .when(F.substring(c, 1, len(JPEG_MAGIC)) == F.lit(JPEG_MAGIC), "jpeg"))


def load_images(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Path, size, kind and bytes of every PNG or JPEG file under ``folder``, judged by leading bytes.

    The binary-file source lists files in parallel and reads each file in a task; the format test runs
    on the bytes in the JVM, so file names and extensions do not matter.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
             .load(folder))
    return (files.withColumn("kind", image_kind("content")).filter(F.col("kind").isNotNull())
            .select("path", "length", "kind", "content"))


def _plain_path(uri: str) -> str:
    """The path of a listed file as the binary-file source writes it."""
    return re.sub(r"^(\w+):///", r"\1:/", unquote(uri))


def pack_folders(spark: SparkSession, root: str) -> DataFrame:
    """Pack the text files of each folder below ``root`` into one text, each under a header with its name.

    Gives ``folder, file_index`` (the names of all files, in code point order), ``text_files`` (how many are text) and
    ``packed``. A file is text if its bytes are valid UTF-8 without a zero byte, whatever its name; the bytes of
    others are dropped where they are read. Each folder becomes one value. As in all folders that Spark reads, names
    that begin with a dot or an underscore are left out.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path", "content")
    # Spark lists files without content but passes over them when it reads, so these are added.
    listed = spark.createDataFrame([(_plain_path(uri),) for uri in files.inputFiles()], "path string")
    empty = listed.join(files.select("path"), "path", "left_anti")
    files = files.union(empty.select("path", F.lit(b"").alias("content")))
    text = F.col("content").cast("string")
    is_text = F.is_valid_utf8(text) & ~F.contains(text, F.lit("\0"))
    name = F.element_at(F.split("path", "/"), -1)
    entry = F.concat(F.lit("----- File: "), name, F.lit(" -----\n"), text, F.lit("\n-------------------------\n"))
    packed = files.select(F.element_at(F.split("path", "/"), -2).alias("folder"),
                          F.struct(name.alias("name"), F.when(is_text, entry).alias("entry")).alias("file"))
    found = packed.groupBy("folder").agg(F.array_sort(F.collect_list("file")).alias("files"))
    entries = F.array_compact(F.transform("files", lambda f: f["entry"]))
    return found.select("folder", F.transform("files", lambda f: f["name"]).alias("file_index"),
                        F.size(entries).cast("long").alias("text_files"), F.array_join(entries, "").alias("packed"))


def write_jsonl(df: DataFrame, path: str) -> None:
    """One JSON object per row, in files under ``path`` (replaced if present)."""
    df.write.mode("overwrite").json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines read with a declared schema (no inference pass over the data)."""
    return spark.read.schema(schema).json(path)
