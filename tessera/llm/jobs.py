"""Ready-made corpus jobs ``job(spark, root)`` over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    exact_copies, fingerprints, licences, mixing, near_duplicates, neighbours, packing, repeated_passages, secret_scan,
    source_divergence, token_counts, toxicity, whitening,
)
from tessera.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder`` (default: the folder named by ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Merkle fingerprints of all documents and of edited copies of them."""
    return fingerprints.fingerprint_documents(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_scan.find_secrets(read_table(spark, root, "documents")).drop("redacted")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that all documents state."""
    return licences.recognise_licences(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents under the 32,000-piece model."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed by source, no source read more than twice."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector id."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of copies and near copies of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, root, "documents"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that repeat."""
    return repeated_passages.remove_repeated_passages(read_table(spark, root, "documents"), with_text=False).drop("kept")


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence.source_divergence(read_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All vectors in their 32 leading principal directions, with variance 1 in each."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def copied_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_copies.exact_copies(read_table(spark, root, "documents"))
