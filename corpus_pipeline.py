"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of tables, and works on all that the
stage before it kept. Stages are written as Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import mixing, near_duplicates, packing, secret_scan, toxicity
from tessera.llm.jobs import tokenizer_file
from tessera.session import shared_dir
from tessera.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, their secrets blanked out."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mixed_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, those of small sources up to twice."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of all documents in sequences of 4,096 tokens, packed within the training blocks that a file holds."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), near=[F.input_file_name()])


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; their results lie in a new folder below the shared one."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
