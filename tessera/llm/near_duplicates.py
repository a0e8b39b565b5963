"""Near-duplicate documents by Order MinHash and banded alignment.

A text is its sequence of five-word shingles, each labelled with how often it has occurred before. Every band
picks the few shingles with the smallest hashes and keeps them in text order, so two texts share a band when
they share shingles and have them in the same order, as small edits leave them. Candidates are then aligned:
their similarity is the number of shingles that match in order over the number in either text.

Only different texts are compared; copies join through the hash of their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.corpus import prepare_workers, stored, texts

SHINGLE_WORDS = 5
#: Groups of shingle hashes whose counts bound how many shingles two texts share.
GROUPS = 64
#: Texts of a bucket that are compared in one piece; larger buckets are cut at random into blocks of about so many.
BLOCK = 256
#: Counters for how common shingles are. They decide on the order of shingles only, so their number costs no result.
COUNTERS = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


def shingles(words: np.ndarray) -> np.ndarray:
    """Occurrence-labelled shingle hashes of a text, in text order, from its word hashes.

    Each value occurs once. A text of fewer words than a shingle is one shingle; an empty one has none.
    """
    if not len(words):
        return np.zeros(0, np.uint64)
    words = words.astype(np.int64).view(np.uint64)
    if len(words) < SHINGLE_WORDS:
        words = np.concatenate([words, np.zeros(SHINGLE_WORDS - len(words), np.uint64)])
    n = len(words) - SHINGLE_WORDS + 1
    values = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        values = mixed(values + words[i:i + n])
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    place = np.arange(n)
    before = np.empty(n, np.uint64)
    before[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return mixed(values + before * np.uint64(0xD1B54A32D192ED03))


def sketch(labelled: np.ndarray, bands: int, picks: int) -> np.ndarray:
    """One key per band: the ``picks`` shingles with the smallest hashes under the band's seed, in text order."""
    n = len(labelled)
    if not n:
        return np.zeros(0, np.int64)
    seeds = mixed(np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    keys = np.empty(bands, np.uint64)
    picks = min(picks, n)
    step = max(1, 4_000_000 // n)
    for at in range(0, bands, step):
        hashes = mixed(labelled[None, :] ^ seeds[at:at + step, None])
        chosen = np.sort(np.argpartition(hashes, picks - 1, axis=1)[:, :picks], axis=1)
        key = np.zeros(len(chosen), np.uint64)
        for j in range(picks):
            key = mixed(key + labelled[chosen[:, j]])
        keys[at:at + step] = key
    return keys.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Shingles that match in order over all shingles of both texts; below ``threshold`` the value may be low.

    A labelled shingle occurs once per text, so the longest alignment is the longest rising run of partners.
    Partners further apart than the shingles that may go unmatched lie outside the band.
    """
    n = len(a) + len(b)
    if not len(a) or not len(b) or min(len(a), len(b)) < threshold * max(len(a), len(b)):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = n * (1 - threshold) / (1 + threshold) + 1
    near = np.abs(i - j) <= band
    if near.sum() < threshold / (1 + threshold) * n - 1e-9:
        return 0.0
    partners = j[near][np.argsort(i[near])]
    matched = len(partners) if (np.diff(partners) > 0).all() else rising(partners)
    return matched / (n - matched)


def rising(values: np.ndarray) -> int:
    """Length of the longest strictly rising subsequence."""
    from bisect import bisect_left

    ends: list[int] = []
    for v in values.tolist():
        at = bisect_left(ends, v)
        ends[at:at + 1] = [v]
    return len(ends)


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, parted by white space."""
    return F.transform(F.array_remove(F.split(text, r"\s+"), ""), lambda w: F.xxhash64(w))


def arrays(column: pa.Array) -> Iterator[np.ndarray]:
    """The values of a list column without copying."""
    flat, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))


def sketches(rows: DataFrame, bands: int, picks: int) -> DataFrame:
    """``node, keys, size, counts`` for every different text of ``rows`` (``node, text``).

    ``size`` is its number of shingles, and ``counts`` has a byte for each of ``GROUPS`` groups of shingle hashes:
    how many of them the text has. It is null if a group has more than a byte holds.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, counts = [], [], []
            for words in arrays(batch.column(1)):
                labelled = shingles(words)
                groups = np.bincount((labelled % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
                keys.append(sketch(labelled, bands, picks))
                sizes.append(len(labelled))
                counts.append(groups.astype(np.uint8).tobytes() if groups.max() < 256 else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.list_(pa.int64())), pa.array(sizes, pa.int64()), pa.array(counts, pa.binary())],
                names=["node", "keys", "size", "counts"])

    made = rows.select("node", word_hashes(F.col("text")).alias("words")).mapInArrow(
        make, "node binary, keys array<long>, size long, counts binary")
    return made.dropDuplicates(["node"])


def spread(rows: DataFrame) -> DataFrame:
    """``node, band, group``: every text in the group of its bucket (of ``n`` texts), large buckets cut at random.

    A group is what one task compares. All pairs of a bucket of up to ``BLOCK`` texts meet.
    """
    block = F.pmod(F.xxhash64("node", "bucket"), F.ceil(F.col("n") / BLOCK))
    return rows.select("node", "band", F.xxhash64("bucket", block).alias("group"))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, cut only where its value changes."""
    held = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            groups = table.column(0).to_numpy()
            last = int(np.searchsorted(groups, groups[-1]))
            if last:
                yield table.slice(0, last).combine_chunks()
            held = table.slice(last)
    if held:
        yield held.combine_chunks()


def open_pairs(table: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per group of ``table``, the row numbers of the pairs that only an alignment can settle.

    Left out are pairs of one label, pairs that meet in an earlier band, and pairs whose sizes or counts rule out
    a similarity of ``threshold``.
    """
    group, band, size, label = (table.column(c).to_numpy() for c in ("group", "band", "size", "label"))
    keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(len(group), -1)
    counts, known = group_counts(table.column("counts"))
    edges = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(group)], strict=True):
        if end - start < 2:
            continue
        at = slice(start, end)
        apart = label[at, None] != label[None, at]
        apart &= np.minimum.outer(size[at], size[at]) >= threshold * np.maximum.outer(size[at], size[at])
        a, b = (x + start for x in np.nonzero(np.triu(apart, 1)))
        met = keys[a, :band[start] + 1] == keys[b, :band[start] + 1]
        first = met[:, -1] & ~met[:, :-1].any(axis=1)
        a, b = a[first], b[first]
        # Two texts share at most the smaller count of every group.
        shared = np.minimum(counts[a], counts[b]).sum(axis=1, dtype=np.int64)
        possible = (shared >= threshold * (size[a] + size[b] - shared) - 1e-9) | ~known[a] | ~known[b]
        if possible.any():
            yield a[possible], b[possible]


def group_counts(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The counts of every text, one row each, and whether they are known."""
    known = column.is_valid().to_numpy()
    counts = np.frombuffer(b"".join(c or bytes(GROUPS) for c in column.to_pylist()), np.uint8)
    return counts.reshape(-1, GROUPS), known


def chosen_texts(nodes: DataFrame, rows: DataFrame, first: DataFrame) -> DataFrame:
    """``node, text`` of every text in ``nodes``.

    ``first`` (``node, first_id``) names one row of ``rows`` per text, so copies of a text are left out before
    texts move.
    """
    ends = nodes.select("node").distinct().join(first, "node").select(F.col("node").alias("end"), "first_id")
    chosen = rows.join(ends, (F.col("node") == F.col("end")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    return chosen.dropDuplicates(["doc_id", "node"]).select("node", "text")


def links(seats: DataFrame, keys: DataFrame, rows: DataFrame, first: DataFrame, threshold: float,
          later: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``a, b``: links of at least ``threshold`` that connect all texts of a group that are alike; and ``node, text``.

    ``seats`` says which texts meet (see :func:`spread`). Texts move only to groups where they have an open pair,
    and pairs that other links of the group connect already are not aligned. All texts are searched once for those
    needed here and those of the nodes in ``later``.
    """
    traits = keys.select("node", "size", "counts", "keys", F.xxhash64("label").alias("label"))
    columns = ["group", "node", "band", "size", "counts", "keys", "label"]
    met = seats.join(traits, "node").select(*columns).repartition("group").sortWithinPartitions("group")

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            needed = np.zeros(table.num_rows, bool)
            for a, b in open_pairs(table, threshold):
                needed[a] = needed[b] = True
            yield from table.filter(pa.array(needed)).combine_chunks().to_batches()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            words = list(arrays(table.column("words").combine_chunks()))
            found = []
            for a, b in open_pairs(table, threshold):
                members, places = np.unique(np.concatenate([a, b]), return_inverse=True)
                texts_of = [shingles(words[m]) for m in members.tolist()]
                label = np.unique(table.column("label").to_numpy()[members], return_inverse=True)[1]
                for i, j in places.reshape(2, -1).T.tolist():
                    if label[i] != label[j] and aligned_similarity(texts_of[i], texts_of[j], threshold) >= threshold:
                        label[label == label[j]] = label[i]
                        found.append((members[i], members[j]))
            ends = np.array(found, np.int64).reshape(-1, 2)
            node = table.column("node").combine_chunks()
            yield pa.RecordBatch.from_arrays([node.take(pa.array(ends[:, 0])), node.take(pa.array(ends[:, 1]))], names=["a", "b"])

    open_rows = stored(met.mapInArrow(narrow, met.schema))
    bodies = stored(chosen_texts(open_rows.select("node").union(later.select("node")), rows, first))
    # Aligning takes long for few bytes, so the number of tasks follows the rows.
    dealt = (open_rows.join(bodies, "node").select(*columns, "text").repartition(open_rows.count() // 2_000 + 8, "group")
             .sortWithinPartitions("group").select(*columns, word_hashes(F.col("text")).alias("words")))
    return stored(dealt.mapInArrow(align, "a binary, b binary")), bodies


def shingle_lists(table: pa.RecordBatch) -> Iterator[np.ndarray]:
    return map(shingles, arrays(table.column("words")))


def common_shingles(bodies: DataFrame) -> np.ndarray:
    """How many shingles of ``bodies`` fall on each of ``COUNTERS`` counters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for labelled in shingle_lists(batch):
                np.add.at(total, (labelled % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    found = bodies.select("words").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(COUNTERS, np.int64)
    total[found["counter"]] = found["n"]
    return total


def sharing_pairs(table: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of texts that share a rare shingle and may be alike, if it is the rarest that they share.

    They have in common at most what follows it in either text.
    """
    shingle, place, size, label = (table.column(c).to_numpy() for c in ("shingle", "place", "size", "label"))

    def possible(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        rest = np.minimum(size[a] - place[a], size[b] - place[b])
        return (label[a] != label[b]) & (rest >= threshold / (1 + threshold) * (size[a] + size[b]) - 1e-9)

    edges = np.concatenate([[0], np.flatnonzero(np.diff(shingle)) + 1, [len(shingle)]])
    ends = np.repeat(edges[1:], np.diff(edges))
    found = [(np.zeros(0, np.int64),) * 2]
    small = np.flatnonzero(np.repeat(np.diff(edges), np.diff(edges)) <= BLOCK)
    for step in range(1, BLOCK):  # the neighbours of all texts at once
        small = small[small + step < ends[small]]
        if not len(small):
            break
        fit = small[possible(small, small + step)]
        found.append((fit, fit + step))
    for large in np.flatnonzero(np.diff(edges) > BLOCK):
        group = np.arange(edges[large], edges[large + 1])
        # The smaller text of a pair, or one of equal ones, has the shingle this early.
        early = group[size[group] - place[group] >= 2 * threshold / (1 + threshold) * size[group] - 1e-9]
        for at in range(0, len(early), BLOCK):
            a, b = np.broadcast_arrays(early[at:at + BLOCK, None], group[None, :])
            fit = possible(a, b)
            found.append((a[fit], b[fit]))
    return tuple(np.concatenate(ends) for ends in zip(*found))


def rare_links(nodes: DataFrame, labels: DataFrame, bodies: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: all links of at least ``threshold`` between texts in ``nodes`` that have different ``labels``.

    ``bodies`` holds their texts (``node, text``).

    Two alike texts share one of the rarest shingles of both (a prefix filter), so texts meet at their rare shingles
    only, and what very many texts have in common brings none of them together. No link is lost.
    """
    bodies = stored(bodies.join(nodes.select("node").distinct(), "node")
                    .join(labels.select("node", F.xxhash64("label").alias("label")), "node"))
    bodies = bodies.select("node", "label", word_hashes(F.col("text")).alias("words"))
    common = common_shingles(bodies)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for labelled in shingle_lists(batch):
                order = np.lexsort((labelled, common[(labelled % np.uint64(COUNTERS)).astype(np.int64)]))
                sizes.append(len(labelled))
                found.append(labelled[order[:len(labelled) - int(np.ceil(threshold * len(labelled) - 1e-9)) + 1]])
            lengths = [len(f) for f in found]
            row = pa.array(np.repeat(np.arange(batch.num_rows), lengths))
            place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, lengths)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)), batch.column("node").take(row),
                 batch.column("label").take(row), pa.array(place), pa.array(np.array(sizes, np.int64)).take(row)],
                names=["shingle", "node", "label", "place", "size"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            a, b = sharing_pairs(table, threshold)
            node = table.column("node").combine_chunks()
            yield pa.RecordBatch.from_arrays([node.take(pa.array(a)), node.take(pa.array(b))], names=["a", "b"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(*(map(shingles, arrays(batch.column(c))) for c in ("words_a", "words_b")))
            alike = pa.array([aligned_similarity(a, b, threshold) >= threshold for a, b in pairs], pa.bool_())
            yield batch.select(["a", "b"]).filter(alike)

    met = (bodies.mapInArrow(rarest, "shingle long, node binary, label long, place long, size long")
           .repartition("shingle").sortWithinPartitions("shingle").mapInArrow(meet, "a binary, b binary"))
    pairs = stored(met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    with_texts = (pairs.join(bodies.select(F.col("node").alias("b"), F.col("words").alias("words_b")), "b")
                  .join(bodies.select(F.col("node").alias("a"), F.col("words").alias("words_a")), "a"))
    return stored(with_texts.select("a", "b", "words_a", "words_b").mapInArrow(align, "a binary, b binary"))


def components(pairs: DataFrame) -> DataFrame:
    """``node, label`` for every linked node: the smallest node that it is connected to.

    Labels pass along the links until none changes. Every node has few links, so no key is hot.
    """
    both = stored(pairs.select(F.col("a").alias("node"), F.col("b").alias("other"))
                  .union(pairs.select(F.col("b").alias("node"), F.col("a").alias("other"))))
    labels = stored(both.groupBy("node").agg(F.min(F.least("node", "other")).alias("label")))
    while True:
        heard = both.join(labels, "node").select(F.col("other").alias("node"), F.col("label").alias("heard"))
        new = stored(labels.join(heard.groupBy("node").agg(F.min("heard").alias("heard")), "node")
                     .select("node", F.least("label", "heard").alias("label"), (F.col("heard") < F.col("label")).alias("moved")))
        labels = new.select("node", "label")
        if new.filter("moved").isEmpty():
            return labels


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text`` and ``node``, the hash that stands for the text."""
    return texts(docs, id_col, text_col).withColumn("node", F.unhex(F.md5(F.col("text").cast("binary"))))


def text_classes(rows: DataFrame, threshold: float, bands: int, picks: int) -> DataFrame:
    """``node, first_id, label``: the smallest document id and the class of every different text.

    Texts that share a band are compared: first those of small buckets and of random parts of large ones, which joins
    most large groups, then those of large buckets that are still apart and share a rare shingle.
    """
    first = stored(rows.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    keys = stored(sketches(rows, bands, picks))

    of_band = keys.select("node", F.posexplode("keys").alias("band", "key"))
    members = stored(of_band.select("node", "band", F.xxhash64("band", "key").alias("bucket")))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    # Written with the sizes of their buckets, so that texts of large ones are found again without a join.
    shared = stored(members.join(buckets, "bucket"))
    crowded = shared.filter(F.col("n") > BLOCK)
    alone = keys.withColumn("label", F.col("node"))
    found, bodies = links(spread(shared), alone, rows, first, threshold, later=crowded)
    labels = components(found)
    joined = stored(keys.select("node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    of_bucket = crowded.join(joined.select("node", F.xxhash64("label").alias("label")), "node").groupBy("bucket")
    apart = stored(of_bucket.agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high").select("bucket"))
    if not apart.isEmpty():
        more = rare_links(crowded.join(apart, "bucket", "left_semi"), joined, bodies, threshold)
        if not more.isEmpty():
            labels = components(found.union(more))
    return stored(first.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, bands: int = 16, picks: int = 3,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, class_id, text_key``; rows of one class are copies or near copies.

    A class is a connected group of texts linked at a similarity of ``threshold`` or more; its id is its
    smallest document id. Equal texts, empty and null ones too, share a class. Rows are kept as they are,
    repeated ones too; a class without any id has a null one. An empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    rows = keyed(docs, id_col, text_col)
    members = text_classes(rows, threshold, bands, picks)
    classes = members.groupBy("label").agg(F.min("first_id").alias("class_id"))
    # Written first, so that the join below can split the rows of a text that has very many copies.
    of_text = stored(members.join(classes, "label").select("node", "class_id"))
    return rows.select("doc_id", "node").join(of_text, "node").select("doc_id", "class_id", F.hex("node").alias("text_key"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, bands: int = 16, picks: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every class of copies and near copies: the one of the smallest id."""
    prepare_workers(docs.sparkSession)
    members = text_classes(keyed(docs, id_col, text_col), threshold, bands, picks)
    first = F.min(F.struct(F.col("first_id").isNull().alias("last"), "first_id", "node")).alias("kept")
    kept = members.groupBy("label").agg(first).select("kept.first_id", F.col("kept.node").alias("kept_node"))
    # Rows travel as one column, so that theirs cannot clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"),
                       F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))).alias("node"))
    return (rows.join(kept, (rows["node"] == kept["kept_node"]) & rows["doc_id"].eqNullSafe(kept["first_id"]), "left_semi")
            .dropDuplicates(["doc_id", "node"]).select("row.*"))
