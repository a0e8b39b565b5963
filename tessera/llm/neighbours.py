"""Approximate nearest neighbours with a hash-prefix forest.

Every tree gives a vector a long string of bits, the sides of random hyperplanes it lies on, and keeps the
strings sorted. A query first meets the vectors that share its longest prefixes and then ascends all trees
together, one bit at a time, to ever larger groups. It stops by itself: for its current worst neighbour, the
chance that a vector as near shares no prefix of the present length in any tree is known, and the ascent ends
once that chance is small. So no number of candidates has to be set, and hard queries look at more vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.corpus import prepare_workers

BITS = 32
POWERS = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)


class PrefixForest:
    """Sorted hash strings of one shard of vectors, for nearest Euclidean distance.

    Vectors are lifted by one coordinate so that the nearest vector is the one at the smallest angle.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int = 64, seed: int = 0):
        self.ids, self.vectors = ids, vectors
        squares = (vectors**2).sum(axis=1)
        self.centre = float(squares.mean())
        self.scale = float(np.sqrt(np.std(squares) / 2))
        lifted = self._lift(vectors, squares)
        self.longest = max(float(np.sqrt((lifted**2).sum(axis=1).max())), 1e-300)
        rest = np.sqrt(np.maximum(self.longest**2 - (lifted**2).sum(axis=1), 0))
        self.planes = np.random.default_rng(seed).standard_normal((trees, BITS, vectors.shape[1] + 2))
        codes = np.stack([self._codes(np.column_stack([lifted, rest]), p) for p in self.planes])
        order = np.argsort(codes, axis=1, kind="stable")
        # All trees lie in one sorted list, the number of the tree above the bits of its strings.
        self.roots = np.arange(trees, dtype=np.int64) << BITS
        self.codes = (np.take_along_axis(codes, order, axis=1) + self.roots[:, None]).ravel()
        self.order = order.ravel()
        self.squares = squares
        self.rounding = 8 * (vectors.shape[1] + 4) * np.finfo(float).eps

    def _lift(self, vectors: np.ndarray, squares: np.ndarray) -> np.ndarray:
        extra = (self.centre - squares) / (2 * self.scale) if self.scale > 1e-9 else np.zeros(len(vectors))
        return np.column_stack([vectors, extra])

    @staticmethod
    def _codes(points: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return ((points @ planes.T) > 0) @ POWERS

    def _groups(self, lifted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the vectors that join the query's group start and end, per prefix length (longest first) and tree."""
        codes = ((self.planes @ lifted) > 0) @ POWERS + self.roots
        shifts = np.arange(BITS + 1)[:, None]
        low = codes >> shifts << shifts
        starts, ends = np.searchsorted(self.codes, np.stack([low, low + (1 << shifts)]))
        # A prefix shorter by one bit adds vectors on one side of the group before.
        before = starts[1:] < starts[:-1]
        return (np.concatenate([starts[:1], np.where(before, starts[1:], ends[:-1])]),
                np.concatenate([ends[:1], np.where(before, starts[:-1], ends[1:])]))

    def _near(self, rows: np.ndarray, query: np.ndarray, square: float, k: int, worst: float) -> np.ndarray:
        """``rows`` without those that cannot be among the ``k`` nearest, by a product with a margin for its rounding."""
        rough = self.squares[rows] - 2 * (self.vectors[rows] @ query) + square
        limit = min(np.partition(rough, k - 1)[k - 1], worst**2) if len(rows) > k else worst**2
        return rows[~(rough > limit + self.rounding * (square + self.squares[rows]))]

    def search(self, query: np.ndarray, own: int, k: int, miss: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found, nearest first, ties to the smaller id."""
        lifted = np.concatenate([query, [self.scale if self.scale > 1e-9 else 0.0, 0.0]])
        starts, ends = self._groups(lifted)
        seen = self.ids == own
        found, distances = np.zeros(0, np.int64), np.zeros(0)
        square = float((query**2).sum())
        length = float(np.sqrt((lifted**2).sum())) * self.longest
        for step, depth in enumerate(range(BITS, -1, -1)):
            grown = starts[step] < ends[step]
            if grown.any():
                fresh = np.zeros(len(self.ids), bool)
                for a, b in zip(starts[step][grown].tolist(), ends[step][grown].tolist(), strict=True):
                    fresh[self.order[a:b]] = True
                fresh &= ~seen
                seen |= fresh
                rows = np.flatnonzero(fresh)
                if len(rows):
                    rows = self._near(rows, query, square, k, distances[-1] if len(found) == k else np.inf)
                    gaps = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
                    found, distances = np.concatenate([found, rows]), np.concatenate([distances, gaps])
                    best = np.lexsort((self.ids[found], distances))[:k]
                    found, distances = found[best], distances[best]
            if len(found) == k and length > 0:
                # A vector at the worst kept distance meets the query at this angle.
                inner = (square - distances[-1] ** 2 + self.centre) / 2
                same_side = 1 - np.arccos(min(max(inner / length, -1.0), 1.0)) / np.pi
                if (1 - same_side**depth) ** len(self.roots) <= miss:
                    break
        return self.ids[found], distances


def usable(vector: Column) -> Column:
    """True for a vector that has a direction: not null, not zero, and without null or non-finite parts."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = 64, miss: float = 0.05,
                       rows_per_shard: int = 50_000, queries_per_block: int = 50_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, by Euclidean distance.

    Vectors lie in shards of at most about ``rows_per_shard`` rows, and fewer when that gives each task a
    shard; every shard answers every query, and the best of all shards stay. A task answers one block of about
    ``queries_per_block`` queries, so its memory does not grow with the tables. ``miss`` bounds the chance to
    overlook a neighbour at the last distance. Unusable vectors (see :func:`usable`) take no part; only vectors
    of the query's own width answer; a query never meets rows of its own id. Equal distances go to the smaller
    id. A query without candidates has no row.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    pick = lambda df: df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v")).filter(
        usable(F.col("v")) & F.col("vec_id").isNotNull()).withColumn("width", F.size("v"))
    rows, asked = pick(vectors), pick(queries)
    n = rows.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(-(-n // rows_per_shard), min(tasks, n // 2_000), 1)
    blocks = max(-(-asked.count() // queries_per_block), 1)
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id", "v"), F.lit(parts))
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    data = rows.withColumn("shard", dealt(shards)).withColumn("block", each(blocks))
    spread = asked.withColumn("block", dealt(blocks)).withColumn("shard", each(shards))

    def answer(key: tuple, points: pd.DataFrame, wanted: Iterator[pd.DataFrame] | pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if points.empty or wanted.empty:
            return pd.DataFrame({c: pd.Series(dtype="float64" if c == "score" else "int64") for c in columns})
        forest = PrefixForest(points["vec_id"].to_numpy(), np.stack(points["v"].to_numpy()), trees)
        found = [forest.search(np.asarray(v), own, k, miss) for own, v in zip(wanted["vec_id"], wanted["v"], strict=True)]
        ids, gaps = (np.concatenate(part) for part in zip(*found, strict=True))
        return pd.DataFrame({"query_id": np.repeat(wanted["vec_id"].to_numpy(), [len(i) for i, _ in found]), "vec_id": ids, "score": gaps})

    found = data.groupBy("width", "shard", "block").cogroup(spread.groupBy("width", "shard", "block")).applyInPandas(
        answer, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
