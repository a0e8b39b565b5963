"""Exact percentiles per group without gathering a group in one task.

Values are first counted per (group, value), which removes repeats on the map side. The counts are
range-partitioned on (group, value), so a group with a large share of the rows spans several partitions.
Each partition numbers its rows in order (``mapInPandas`` over a sorted partition), the per-partition
totals (at most one row per partition and group) give each partition's offset within its group, and
only the rows that hold a wanted rank are kept. Percentile ``p`` of ``n`` values is the linear
interpolation between the values at ranks ``floor(p (n - 1))`` and ``ceil(p (n - 1))`` (from 0).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import shared_dir, ship_package


def exact_percentiles(df: DataFrame, group: str, value: str, ps: list[float], partitions: int | None = None
                      ) -> DataFrame:
    """``group``, ``n`` and one column ``p<100 p>`` per percentile; NULL values are ignored."""
    spark = df.sparkSession
    ship_package(spark)
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("c")))
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, group, value).sortWithinPartitions(group, value)
    key_type = df.schema[group].dataType
    schema = T.StructType([T.StructField(group, key_type), T.StructField(value, T.DoubleType()),
                           T.StructField("c", T.LongType()), T.StructField("pid", T.IntegerType()),
                           T.StructField("before", T.LongType())])

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        pdf["pid"] = pid
        pdf["before"] = pdf.groupby(group, sort=False, dropna=False)["c"].cumsum() - pdf["c"]
        pdf[value] = pdf[value].astype("float64")
        yield pdf[[group, value, "c", "pid", "before"]]

    # Checkpointed to the shared folder so that both uses read the same numbering, even if executors are
    # lost in between (a recomputed range partitioning could draw other boundaries).
    shared_dir(spark)
    numbered = ranged.mapInPandas(number, schema).checkpoint(eager=True)
    totals = numbered.groupBy("pid", group).agg(F.sum("c").alias("t"))
    w = Window.partitionBy(group).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("off", F.coalesce(F.sum("t").over(w), F.lit(0)).cast("long"))
    sizes = totals.groupBy(group).agg(F.sum("t").alias("n"))
    # wanted ranks per group, located to the partition that holds them (small: one row per rank)
    pos = F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(p) * (F.col("n") - 1)).alias("pos")) for i, p in
                    enumerate(ps)])
    wanted = (sizes.select(group, "n", F.inline(pos))
              .select(group, "n", "i", "pos", F.explode(F.array_distinct(F.array(
                  F.floor("pos").cast("long"), F.ceil("pos").cast("long")))).alias("r")))
    located = (_join(wanted, offsets, [group])
               .filter((F.col("r") >= F.col("off")) & (F.col("r") < F.col("off") + F.col("t")))
               .select("pid", group, "n", "i", "pos", "r", "off"))
    hits = (_join(numbered, located, ["pid", group])
            .filter((F.col("r") >= F.col("off") + F.col("before"))
                    & (F.col("r") < F.col("off") + F.col("before") + F.col("c")))
            .select(group, "n", "i", "pos", "r", F.col(value).alias("v")))
    per_p = hits.groupBy(group, "n", "i", "pos").agg(
        F.min_by("v", "r").alias("lo_v"), F.max_by("v", "r").alias("hi_v"))
    interp = F.col("lo_v") + (F.col("pos") - F.floor("pos")) * (F.col("hi_v") - F.col("lo_v"))
    out = per_p.groupBy(group, "n").agg(F.map_from_entries(F.collect_list(F.struct("i", interp))).alias("m"))
    return out.select(group, F.col("n").cast("long"),
                      *[F.col("m")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(ps)])


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL keys match each other (a NULL group is a group too)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])
