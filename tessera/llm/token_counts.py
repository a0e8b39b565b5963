"""Token counts of a SentencePiece BPE model, mostly by looking up whole words.

BPE never merges across a boundary that no vocabulary piece spans. When no piece holds a space mark after
another character, and none holds a line break beside other characters, a text falls apart into units (a
word with the spaces before it, or a line break with the word behind it) whose token counts add up. Before
any text is read, the vocabulary strings that encode alone as one token are proved by encoding each of
them; those units count as one, and only the rest go through the merge loop, once per distinct unit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.corpus import prepare_workers, texts

SPACE_MARK = "▁"
UNIT = re.compile(r" +[^ \n]*|\n[^ \n]*")


class UnitCounts(dict):
    """Tokens per unit. It starts with the proven whole tokens and keeps at most ``max_units`` merged ones."""

    def __init__(self, model_file: str, max_units: int = 400_000):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.separable = not any(SPACE_MARK in p.lstrip(SPACE_MARK) or ("\n" in p and p != "\n") for p in pieces)
        words = [" " + p[1:] for p in pieces if p[0] == SPACE_MARK and p.strip(SPACE_MARK)]
        self.whole = {w: 1 for w in words if len(self.model.encode(w[1:])) == 1}
        self.whole[" "] = 1
        self.max_units = len(self.whole) + max_units
        self.update(self.whole)

    def __missing__(self, unit: str) -> int:
        # The model puts one space mark before a text: it is the unit's own first space, or it is taken off.
        n = len(self.model.encode(unit[1:])) if unit[0] == " " else len(self.model.encode(unit)) - 1
        if len(self) >= self.max_units:
            self.clear()
            self.update(self.whole)
        self[unit] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self.separable:
            return len(self.model.encode(text))
        return sum(map(self.__getitem__, UNIT.findall(" " + text.replace(SPACE_MARK, " "))))


@lru_cache(maxsize=2)
def unit_counts(model_file: str) -> UnitCounts:
    """One table of counts per Python worker."""
    return UnitCounts(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Counts equal those of the library without begin, end or special tokens. A null or empty text has no
    token. Repeated rows and null ids give a row each; an empty table gives none. ``model_file`` must be
    readable on every worker. There is no shuffle.
    """
    prepare_workers(docs.sparkSession)
    rows = texts(docs, id_col, text_col).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = unit_counts(model_file)
        for batch in batches:
            n = pa.array([counts.count(t.as_py()) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), n], names=["doc_id", "n_bytes", "n_tokens"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
