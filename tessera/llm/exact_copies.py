"""Exact copies found by comparing recipes of content-defined chunks.

A text is cut where the bytes before a place hash to a given pattern, so equal passages give equal chunks wherever
they stand. Each distinct chunk moves once, to prove that its identifier stands for its bytes alone. From then on a
text is its recipe, the ordered list of chunk identifiers: texts are equal exactly if their recipes are, and only
recipes are grouped and joined, however long the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.corpus import prepare_workers, stored, texts

#: One random number per byte value for the rolling hash, derived from the value.
GEAR = np.array([int.from_bytes(hashlib.blake2b(bytes([b]), digest_size=4).digest(), "little") for b in range(256)],
                dtype=np.uint32)
#: Bytes that decide on a cut: the rolling hash has 32 bits and forgets one with each byte.
WINDOW = 32
#: Mean length of a chunk in bytes, and the longest one, for texts that never hash to the pattern.
MEAN_CHUNK = 4096
LONGEST_CHUNK = 8 * MEAN_CHUNK
#: Bytes that are hashed at a time, so that memory does not grow with a text.
HASHED_BYTES = 1 << 20
#: Parts into which the copies of one text are dealt when groups and rows meet.
PARTS = 256


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end: a function of its bytes alone."""
    ends = [0]
    for start in range(0, len(data), HASHED_BYTES):
        before = max(0, start - WINDOW + 1)
        rolling = GEAR[np.frombuffer(data[before:start + HASHED_BYTES], dtype=np.uint8)]
        for reach in (1, 2, 4, 8, 16):
            rolling[reach:] += rolling[:-reach] << np.uint32(reach)
        for end in (np.flatnonzero(rolling < 2**32 // MEAN_CHUNK) + before + 1).tolist():
            if end > start and end >= WINDOW:
                ends += range(ends[-1] + LONGEST_CHUNK, end, LONGEST_CHUNK)
                ends.append(end)
    ends += range(ends[-1] + LONGEST_CHUNK, len(data), LONGEST_CHUNK)
    return ends[1:] + [len(data)] * (ends[-1] < len(data))


def chunks(data: bytes) -> list[bytes]:
    """The chunks of ``data`` in order; together they are ``data``."""
    ends = chunk_ends(data)
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def chunk_id(chunk: bytes, id_bytes: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=id_bytes).digest()


def _normalised(batch: pa.RecordBatch) -> list[bytes]:
    """Texts as UTF-8 with A to Z in lower case; other letters stay."""
    return [t.lower() for t in batch.column("text").to_pylist()]


def identifiers_hold(data: DataFrame, id_bytes: int) -> bool:
    """True if no two different chunks of the binary column ``text`` share an identifier of ``id_bytes`` bytes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {c for text in _normalised(batch) for c in chunks(text)}
            yield pa.RecordBatch.from_arrays([pa.array([chunk_id(c, id_bytes) for c in found], pa.binary()),
                                              pa.array(found, pa.binary())], names=["id", "chunk"])

    distinct = data.select("text").mapInArrow(cut, "id binary, chunk binary").groupBy("id", "chunk").agg(F.lit(1))
    return distinct.groupBy("id").count().filter("count > 1").isEmpty()


def text_recipes(docs: DataFrame, id_bytes: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``recipe`` (chunk identifiers in order, joined) and ``text_sha256`` per row of ``docs``.

    Identifiers get longer until each stands for one chunk of the table, so equal recipes mean equal texts.
    """
    prepare_workers(docs.sparkSession)
    data = texts(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))
    while not identifiers_hold(data, id_bytes):
        id_bytes *= 2

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normal = _normalised(batch)
            recipes = [b"".join(chunk_id(c, id_bytes) for c in chunks(t)) for t in normal]
            digests = [hashlib.sha256(t).hexdigest() for t in normal]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(recipes, pa.binary()), pa.array(digests)],
                                             names=["doc_id", "recipe", "text_sha256"])

    id_type = data.schema["doc_id"].dataType.simpleString()
    return data.mapInArrow(describe, f"doc_id {id_type}, recipe binary, text_sha256 string")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", id_bytes: int = 16) -> DataFrame:
    """Which row stays of each group of texts that are equal but for the case of A to Z.

    Gives ``doc_id, keep_id, group_size, kept, text_sha256`` per row. The row with the largest id stays. A null text
    is empty; a null id stays only where the whole group has none. Rows that repeat an id and its text all count,
    and all are marked alike. An empty table gives an empty result.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    rows = stored(text_recipes(docs, id_bytes, id_col, text_col).withColumn("part", part))
    # The copies of one text are counted part by part, and meet the outcome in their part again.
    parts = rows.groupBy("recipe", "part").agg(F.max("doc_id").alias("top"), F.count(F.lit(1)).alias("size"))
    same_text = Window.partitionBy("recipe")
    groups = parts.select("recipe", "part", F.max("top").over(same_text).alias("keep_id"),
                          F.sum("size").over(same_text).alias("group_size"))
    return (rows.join(groups, ["recipe", "part"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
