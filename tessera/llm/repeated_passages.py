"""Removal of passages that occur more than once, by suffix sorting with hash comparisons.

A byte goes when it lies in a string of ``length`` bytes that also starts anywhere else. To sort only suffixes
that may repeat, every start is filed under the smallest hash of the shorter strings inside its string. Equal
strings are filed alike, and neighbouring starts mostly share a file, so one row stands for a run of starts:

1. runs whose file occurs once are unique, and equal runs repeat as a whole; neither needs sorting;
2. the starts of the other runs, those at the edges of repeated passages, are suffix-sorted. Prefix hashes and
   a binary search give the common extension of two suffixes, so a comparison takes logarithmic time; strings
   that come out equal are compared byte by byte.

A file with very many different runs is sorted in parts, and what the parts hold is then matched by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.corpus import prepare_workers, stored, texts
from tessera.llm.near_duplicates import mixed

BASE = 0x5851F42D4C957F2D
#: Starts that are hashed at a time, which bounds the memory of very long texts.
CHUNK = 1 << 19
#: What is known about a run: it repeats as a whole; the same, and it stands for its equals; it must be sorted.
REPEATED, SPOKESMAN, OPEN = 0, 1, 2


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class PrefixHashes:
    """Polynomial hashes of any string inside ``data``, each from two prefix sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(max(1 << 20, 1 << len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.down[start]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima of blocks."""
    n = len(values) - width + 1
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[:len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def find_runs(data: np.ndarray, length: int, inner: int) -> dict[str, np.ndarray]:
    """Runs of starts that are filed alike: ``file, body`` (hash of all their bytes), ``first, last, loops``.

    ``loops`` marks runs that hold the string they are filed under twice, so that starts inside may be equal.
    """
    parts = []
    for at in range(0, len(data) - length + 1, CHUNK):
        piece = data[at:at + CHUNK + length - 1]
        hashes = PrefixHashes(piece)
        short = mixed(hashes.of(np.arange(len(piece) - inner + 1), inner))
        files = sliding_minimum(short, length - inner + 1)
        first = np.flatnonzero(np.concatenate([[True], files[1:] != files[:-1]]))
        last = np.concatenate([first[1:], [len(files)]]) - 1
        body = mixed(hashes.of(first, last - first + length) + mixed((last - first).astype(np.uint64)))
        # Places whose short string files some start: it is the smallest of a string that it lies in.
        edge = np.full(length - inner, np.iinfo(np.uint64).max, np.uint64)
        filing = np.flatnonzero(short == ~sliding_minimum(np.concatenate([edge, ~files, edge]), length - inner + 1))
        low = np.searchsorted(filing, first)
        count = np.searchsorted(filing, last + length - inner, "right") - low
        begin = np.concatenate([[0], np.cumsum(count)[:-1]])
        inside = np.repeat(low - begin, count) + np.arange(count.sum())
        loops = np.add.reduceat((short[filing[inside]] == np.repeat(files[first], count)).astype(np.int64), begin) > 1
        parts.append((files[first], body, first + at, last + at, loops))
    names = ("file", "body", "first", "last", "loops")
    return {n: np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i, n in enumerate(names)}


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of their first ``length`` bytes, and whether each equals the one before it."""
    hashes = PrefixHashes(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i:i + len(data)]

    def extension(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.full(len(a), 8), np.full(len(a), length)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = hashes.of(a, middle) == hashes.of(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def order(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 for every pair of suffixes."""
        x, y = words[a], words[b]
        sign = (x > y).astype(np.int8) - (x < y)
        ties = np.flatnonzero(x == y)
        common = extension(a[ties], b[ties])
        open_ = common < length
        p, q = data[a[ties][open_] + common[open_]], data[b[ties][open_] + common[open_]]
        sign[ties[open_]] = (p > q).astype(np.int8) - (p < q)
        return sign

    def merge(items: np.ndarray, width: int, offset: int) -> np.ndarray:
        """Merge neighbouring sorted blocks: an item moves by its rank in the other block."""
        place = np.arange(offset, len(items))
        block = (place - offset) // width
        other = offset + (block ^ 1) * width
        low, high = np.minimum(other, len(items)), np.minimum(other + width, len(items))
        begin = low.copy()
        left = block % 2 == 0
        live = np.flatnonzero(low < high)
        while len(live):
            middle = (low[live] + high[live]) // 2
            sign = order(items[middle], items[place[live]])
            up = np.where(left[live], sign < 0, sign <= 0)
            low[live], high[live] = np.where(up, middle + 1, low[live]), np.where(up, high[live], middle)
            live = live[low[live] < high[live]]
        out = items.copy()
        out[np.minimum(other, offset + block * width) + (place - offset - block * width) + low - begin] = items[place]
        return out

    # Eight bytes settle most of the order. Suffixes that tie stand together, so blocks twice as wide as the
    # longest tie, merged once more across their borders, finish it.
    items = starts[np.argsort(words[starts], kind="stable")]
    ties = np.flatnonzero(np.concatenate([[True], words[items][1:] != words[items][:-1], [True]]))
    longest, width = int(np.diff(ties).max(initial=1)), 1
    while width < 2 * longest:
        items, width = merge(items, width, 0), 2 * width
    if longest > 1:
        items = merge(items, width // 2, width // 2)
    equal = np.zeros(len(items), bool)
    near = np.flatnonzero(words[items][1:] == words[items][:-1]) + 1
    near = near[hashes.of(items[near], length) == hashes.of(items[near - 1], length)]
    for i in [*range(0, length - 8, 8), length - 8]:
        near = near[words[items[near] + i] == words[items[near - 1] + i]]
    equal[near] = True
    return items, equal


def spans_of(starts: np.ndarray, length: int) -> np.ndarray:
    """``[from, to)`` of the bytes covered by strings at the sorted ``starts``; touching spans are one."""
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    breaks = np.flatnonzero(np.diff(starts) > length)
    return np.column_stack([starts[np.concatenate([[0], breaks + 1])], starts[np.concatenate([breaks, [len(starts) - 1]])] + length])


def joined(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans made one."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.column_stack([spans[new, 0], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(spans) - 1]])]])


def settle(data: np.ndarray, facts: dict[str, np.ndarray], length: int, inner: int) -> tuple[np.ndarray, list[dict]]:
    """Spans that are known to repeat, and the pieces whose starts must be sorted.

    ``facts`` has ``body``, ``state`` and ``parts`` of runs that share their file with others.
    """
    runs = find_runs(data, length, inner)
    order = np.argsort(facts["body"], kind="stable")
    bodies = facts["body"][order]
    at = np.minimum(np.searchsorted(bodies, runs["body"]), len(bodies) - 1)
    known = np.flatnonzero(bodies[at] == runs["body"])
    state, parts = facts["state"][order][at], facts["parts"][order][at]
    whole = known[state[known] != OPEN]
    spans = [np.column_stack([runs["first"][whole], runs["last"][whole] + length])]
    pieces = []
    for r in known[state[known] != REPEATED]:
        first, last = int(runs["first"][r]), int(runs["last"][r])
        sections = [(first, last)]
        if runs["loops"][r]:
            # Equal starts inside the run repeat; the first of each stands for them.
            hashes = PrefixHashes(data[first:last + length]).of(np.arange(last - first + 1), length)
            _, fresh, which, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            spans.append(spans_of(first + np.flatnonzero(count[which] > 1), length))
            fresh = np.sort(fresh)
            cuts = np.flatnonzero(np.diff(fresh) > 1)
            sections = zip(first + fresh[np.concatenate([[0], cuts + 1])], first + fresh[np.concatenate([cuts, [len(fresh) - 1]])],
                           strict=True)
        pieces += [{"file": int(runs["file"][r].view(np.int64)), "parts": int(parts[r]), "start": int(a),
                    "bytes": data[a:b + length].tobytes()} for a, b in sections]
    return joined(np.concatenate(spans)), pieces


def remove_repeated_passages(docs: DataFrame, length: int = 400, inner: int | None = None, pieces_per_task: int = 1_000,
                             with_text: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` (the bytes left).

    Texts are UTF-8 bytes; strings never cross documents, and all are judged on the input. A null or empty text
    and one shorter than ``length`` stay as they are. Rows that repeat count as different places, so long
    copies lose all their bytes. Without ``with_text``, ``kept`` is null for texts that stay whole, and they are
    not carried from step to step. ``inner`` is the length of the strings that starts are filed under.
    """
    prepare_workers(docs.sparkSession)
    inner = inner or max(8, length * 3 // 4)
    rows = texts(docs, id_col, text_col).withColumn("row", F.xxhash64(F.col("doc_id").cast("string"), "text"))

    def file_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[np.ndarray]] = [[], [], []]
            for row, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                runs = find_runs(np.frombuffer(value.as_py().encode(), np.uint8), length, inner)
                # A run with equal starts inside gets a second body, so that its file counts as shared.
                loops = runs["loops"].astype(bool)
                files = np.concatenate([runs["file"], runs["file"][loops]])
                out[0].append(np.full(len(files), row, np.int64))
                out[1].append(files.astype(np.uint64).view(np.int64))
                out[2].append(np.concatenate([runs["body"], ~runs["body"][loops]]).astype(np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], names=["row", "file", "body"])

    long_enough = rows.filter(F.octet_length("text") >= length).select("row", "text")
    runs = stored(long_enough.mapInArrow(file_runs, "row long, file long, body long"))
    shared = stored(runs.groupBy("file").agg(F.count("*").alias("n"), F.min("body").alias("least"), F.max("body").alias("most"))
                    .filter("n > 1").select("file", (F.col("least") != F.col("most")).alias("differ")))
    runs = stored(runs.join(shared, "file"))
    bodies = stored(runs.filter("differ").groupBy("file", "body").agg(F.count("*").alias("n"), F.min("row").alias("chosen")))
    parts = stored(bodies.groupBy("file").agg(F.ceil(F.count("*") / pieces_per_task).cast("int").alias("parts")))
    bodies = stored(bodies.join(parts, "file"))
    state = (F.when(F.col("n") == 1, F.lit(OPEN)).when(F.col("row") == F.col("chosen"), F.lit(SPOKESMAN)).otherwise(F.lit(REPEATED)))
    facts = (runs.filter("differ").join(bodies, ["file", "body"]).select("row", "body", state.alias("state"), "parts")
             .union(runs.filter("not differ").select("row", "body", F.lit(REPEATED), F.lit(1))))
    of_row = facts.groupBy("row").agg(F.collect_set(F.struct("body", "state", "parts")).alias("facts"))

    def settle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            carried, digests, spans, pieces = [], [], [], []
            for value, known in zip(batch.column(2), batch.column(3), strict=True):
                found, more, text = np.zeros((0, 2), np.int64), [], value.as_py()
                digests.append(None if known.is_valid else hashlib.sha256(text.encode()).hexdigest())
                carried.append(text if with_text or known.is_valid else None)
                if known.is_valid:
                    fields = {n: known.values.field(n).to_numpy() for n in ("body", "state", "parts")}
                    fields["body"] = fields["body"].view(np.uint64)
                    found, more = settle(np.frombuffer(text.encode(), np.uint8), fields, length, inner)
                spans.append(found.ravel())
                pieces.append(more)
            kinds = pa.struct([("file", pa.int64()), ("parts", pa.int32()), ("start", pa.int64()), ("bytes", pa.binary())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(carried, pa.string()), pa.array(digests, pa.string()),
                 pa.array(spans, pa.list_(pa.int64())), pa.array(pieces, pa.list_(kinds)), batch.column(4)],
                names=["row", "doc_id", "text", "digest", "spans", "pieces", "n_bytes"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    settled = stored(rows.select("row", "doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"))
                     .join(of_row, "row", "left").select("row", "doc_id", "text", "facts", "n_bytes").mapInArrow(
        settle_rows, f"row long, doc_id {kind}, text string, digest string, spans array<long>, "
                     "pieces array<struct<file: long, parts: int, start: long, bytes: binary>>, n_bytes long"))
    pieces = settled.select("row", F.inline("pieces"))
    groups = pieces.count() // pieces_per_task + 1
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("row", "start"), F.col("parts"))).otherwise(F.lit(0))
    group = F.when(F.col("parts") > 1, F.xxhash64("file", part)).otherwise(F.pmod("file", F.lit(groups)))

    def sort_group(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group["bytes"].map(len).to_numpy()
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(group["bytes"]), np.uint8)
        owner = np.repeat(np.arange(len(group)), sizes - length + 1)
        shift = (ends - sizes) - np.concatenate([[0], np.cumsum(sizes - length + 1)[:-1]])
        starts = np.arange(len(owner)) + shift[owner]
        items, equal = sorted_suffixes(data, starts, length)
        twice = equal | np.concatenate([equal[1:], [False]])
        place = np.searchsorted(ends, items, "right")
        start = group["start"].to_numpy()[place] + items - (ends - sizes)[place]
        row = group["row"].to_numpy()[place]
        out = []
        # Runs of repeated starts become spans.
        chosen = np.lexsort((start[twice], place[twice]))
        s, p = start[twice][chosen], place[twice][chosen]
        if len(s):
            new = np.flatnonzero(np.concatenate([[True], (np.diff(s) != 1) | (np.diff(p) != 0)]))
            stop = np.concatenate([new[1:], [len(s)]]) - 1
            out.append(pd.DataFrame({"row": row[twice][chosen][new], "start": s[new], "stop": s[stop] + length, "body": None}))
        # Files sorted in parts: one start for each different string goes on.
        split = ~equal & (group["parts"].to_numpy()[place] > 1)
        if split.any():
            body = mixed(PrefixHashes(data).of(items[split], length)).view(np.int64)
            out.append(pd.DataFrame({"row": row[split], "start": start[split], "stop": start[split] + length, "body": body}))
        empty = pd.DataFrame({"row": [], "start": [], "stop": [], "body": []})
        return pd.concat(out, ignore_index=True).astype({"body": "Int64"}) if out else empty

    # Sorting takes long for its few bytes, so the number of tasks follows the pieces.
    found = stored(pieces.withColumn("group", group).repartition(groups // 8 + 8, "group").groupBy("group").applyInPandas(
        sort_group, "row long, start long, stop long, body long"))
    across = found.filter("body is not null")
    again = stored(across.groupBy("body").count().filter("count > 1").select("body"))
    spans = found.filter("body is null").union(across.join(again, "body").select("row", "start", "stop", "body"))
    more = spans.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("more"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for value, digest, flat, extra in zip(*batch.columns[2:], strict=True):
                if digest.is_valid:
                    out.append((0, 0, digest.as_py(), value.as_py().encode() if value.is_valid else None))
                    continue
                data = value.as_py().encode()
                known = flat.values.to_numpy().reshape(-1, 2)
                if extra.is_valid:
                    known = np.concatenate([known, np.column_stack([extra.values.field(n).to_numpy() for n in ("start", "stop")])])
                gone = joined(known).tolist()
                kept = b"".join(data[a:b] for a, b in zip([0, *(e for _, e in gone)], [*(s for s, _ in gone), len(data)], strict=True))
                out.append((len(data) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([o[i] for o in out], t) for i, t in enumerate(kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return settled.join(more, "row", "left").select("doc_id", "n_bytes", "text", "digest", "spans", "more").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
