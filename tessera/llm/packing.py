"""Packing documents into training sequences beside their lexical neighbours.

Documents are sorted by a sketch of their vocabulary, the words with the smallest hashes, so that those with many
words in common come together, the closer the larger the table. They are cut into shards in this order. Each shard has an inverted index of its token ids with
BM25 weights. A document starts a sequence, and the unused documents that match it best fill the rest. A
document that does not fit is cut, and its rest starts the next sequence, so full sequences have no padding.
What is left at the end of a task becomes sequences whose lengths are powers of two, which need none either.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.corpus import prepare_workers, stored

#: Little-endian unsigned 32-bit ids.
ID_TYPE = np.dtype("<u4")


#: Words of Latin letters, which any tokenizer that folds case folds like Python, and the marks that follow them.
LATIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
MARKS = ".,!?;:"


class WordIds(dict):
    """Token ids (as bytes) of words, for tokenizers that fold case and part letters, marks and white space first.

    So a word's ids are those of its lower-case letters and of the marks behind them. What is new goes through
    the tokenizer once, bare letters through its merges alone; at most ``max_words`` are remembered.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 800_000):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.max_words = max_words

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        if not LATIN.fullmatch(letters):
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, ID_TYPE).tobytes()
        elif letters != word:
            ids = self[letters] + self[word[len(letters):]]
        elif (low := word.lower()) != word:
            ids = self[low]
        else:
            merged = self.tokenizer.model.tokenize(word if word.isascii() else self.as_letters(word)[0][0])
            ids = array("I", [t.id for t in merged]).tobytes()
        if len(self) >= self.max_words:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> WordIds:
    """One table of words per Python worker."""
    return WordIds(tokenizer_file)


class InvertedIndex:
    """BM25 postings of the documents of one shard. Terms found in over half of them weigh nothing."""

    def __init__(self, documents: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        n = len(documents)
        sizes = np.array([len(d) for d in documents])
        owner = np.repeat(np.arange(n, dtype=np.int64), sizes)
        pairs, tf = np.unique((np.concatenate(documents).astype(np.int64) * n) + owner, return_counts=True)
        terms, self.owner = np.divmod(pairs, n)
        self.terms, self.start, df = np.unique(terms, return_index=True, return_counts=True)
        self.df = df
        idf = np.maximum(np.log((n - df + 0.5) / (df + 0.5)), 0.0)
        norm = k1 * (1 - b + b * sizes / sizes.mean())
        self.weight = np.repeat(idf, df) * tf * (k1 + 1) / (tf + norm[self.owner])
        self.telling = idf > 0
        self.n = n

    def scores(self, document: np.ndarray) -> np.ndarray:
        """The BM25 score of every document of the shard for the distinct terms of ``document``."""
        at = np.searchsorted(self.terms, np.unique(document))
        at = at[self.telling[at]]
        if not len(at):
            return np.zeros(self.n)
        df = self.df[at]
        postings = np.repeat(self.start[at] - np.concatenate([[0], np.cumsum(df)[:-1]]), df) + np.arange(df.sum())
        return np.bincount(self.owner[postings], self.weight[postings], self.n)


class Packer:
    """Fills sequences one after another; ``rows`` collects ``(document, start, length, sequence, offset)``."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence, self.filled = window, first_sequence, 0
        self.rows: list[tuple[int, int, int, int, int]] = []

    def place(self, document: int, size: int) -> None:
        """Put a whole document at the end, cut where sequences end."""
        start = 0
        while start < size:
            take = min(size - start, self.window - self.filled)
            self.rows.append((document, start, take, self.sequence, self.filled))
            start, self.filled = start + take, self.filled + take
            if self.filled == self.window:
                self.sequence, self.filled = self.sequence + 1, 0

    def shard(self, documents: list[np.ndarray], first: int) -> None:
        """Place all documents of a shard, numbered from ``first``, neighbours together.

        The document that ends a sequence, and whose rest may open the next, is the seed of the next.
        """
        index = InvertedIndex(documents)
        unused = np.ones(index.n, bool)
        seed, unused[0] = 0, False
        self.place(first, len(documents[0]))
        while unused.any():
            sequence = self.sequence
            ranked = np.argsort(-index.scores(documents[seed]), kind="stable")
            for seed in ranked[unused[ranked]].tolist():
                unused[seed] = False
                self.place(first + seed, len(documents[seed]))
                if self.sequence != sequence:
                    break

    def finish(self) -> None:
        """Cut the open sequence into lengths that are powers of two."""
        open_rows = [r for r in self.rows if r[3] == self.sequence]
        if not self.filled or self.filled & (self.filled - 1) == 0:
            return
        self.rows = [r for r in self.rows if r[3] != self.sequence]
        left, self.filled = self.filled, 0
        room = 1 << (left.bit_length() - 1)
        for document, start, size, _, _ in open_rows:
            while size:
                take = min(size, room - self.filled)
                self.rows.append((document, start, take, self.sequence, self.filled))
                start, size, left, self.filled = start + take, size - take, left - take, self.filled + take
                if self.filled == room and left:
                    self.sequence, self.filled, room = self.sequence + 1, 0, 1 << (left.bit_length() - 1)


def vocabulary_sketch(ids: np.ndarray, size: int = 4) -> list[int]:
    """The smallest ``size`` hashes of the distinct ids: two texts agree in the first as often as in their words."""
    hashes = np.unique(ids).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(1)
    return np.sort(np.partition(hashes, size)[:size] if len(hashes) > size else hashes).tolist()


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2,
                   shard_documents: int = 256, shard_tokens: int = 2_000_000, near: list[Column] | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    A document is its token ids and then ``end_id``; a null or empty text is ``end_id`` alone. Every id lies
    in one piece, and pieces follow each other in a sequence without gaps. ``near`` are columns whose equal
    values should share shards (default: ``lang`` if there is one); rows of one value still spread over many
    tasks. A shard closes at ``shard_documents`` documents or ``shard_tokens`` tokens. Repeated rows are packed
    as documents of their own; an empty table gives no piece.
    """
    prepare_workers(docs.sparkSession)
    near = near if near is not None else [F.col("lang")] if "lang" in docs.columns else []
    keys = [f"near_{i}" for i in range(len(near))]
    end = np.array([end_id], ID_TYPE).tobytes()
    rows = docs.select(F.col(id_col).alias("doc_id"), *[c.cast("string").alias(k) for c, k in zip(near, keys, strict=True)],
                       F.xxhash64(F.col(id_col).cast("string")).alias("spread"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer_file).encode
        for batch in batches:
            ids = [encode(t.as_py()) + end for t in batch.column("text")]
            sketches = [vocabulary_sketch(np.frombuffer(i, ID_TYPE)) for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sketches, pa.list_(pa.int64())), pa.array(ids, pa.binary())],
                                             names=[*batch.schema.names[:-1], "sketch", "ids"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    # Written once: finding the borders of the ranges reads the rows before they are dealt.
    tokenised = stored(rows.mapInArrow(tokenise, f"{kinds}, sketch array<long>, ids binary"))
    # Copies of a text have one sketch; the hash of their id lets a border fall between them.
    order = [*keys, "sketch", "spread"]
    dealt = tokenised.repartitionByRange(*order).sortWithinPartitions(*order, "doc_id", "ids").select("doc_id", "ids")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        held: dict[int, tuple[object, bytes]] = {}  # documents with pieces that are not sent yet
        shard: list[np.ndarray] = []
        count = tokens = 0

        def sent(all_rows: bool) -> pa.RecordBatch:
            out = [r for r in packer.rows if all_rows or r[3] < packer.sequence]
            packer.rows = [] if all_rows else [r for r in packer.rows if r[3] >= packer.sequence]
            columns = [pa.array([held[r[0]][0] for r in out], id_type)]
            columns += [pa.array([r[i] for r in out], pa.int64()) for i in (1, 2)]
            columns.append(pa.array([zlib.crc32(memoryview(held[d][1])[4 * a:4 * (a + n)]) for d, a, n, _, _ in out], pa.int64()))
            columns.append(pa.array([len(held[r[0]][1]) // 4 for r in out], pa.int64()))
            columns += [pa.array([r[i] for r in out], pa.int64()) for i in (3, 4)]
            still = {r[0] for r in packer.rows}
            for d in [d for d in held if d not in still]:
                del held[d]
            return pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = value.as_py()
                held[count] = (key, ids)
                shard.append(np.frombuffer(ids, ID_TYPE))
                count, tokens = count + 1, tokens + len(shard[-1])
                if len(shard) >= shard_documents or tokens >= shard_tokens:
                    packer.shard(shard, count - len(shard))
                    shard, tokens = [], 0
                    yield sent(False)
        if count:
            if shard:
                packer.shard(shard, count - len(shard))
            packer.finish()
            yield sent(True)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return dealt.mapInArrow(pack, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                  "sequence_id long, offset long")
