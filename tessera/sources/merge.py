"""Keyed upserts into stored tables, and refresh-on-change of derived tables."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.store import BucketedTable, TableStore


def latest_per_key(batch: DataFrame, key: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key: the row that sorts last by ``order``, or any row when the copies are equal."""
    if not order:
        return batch.dropDuplicates(key)
    w = Window.partitionBy(*key).orderBy(*[F.desc_nulls_last(c) for c in order])
    return batch.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def upsert(table: BucketedTable, batch: DataFrame, key: list[str], bucket: Column,
           order: list[str] | None = None) -> DataFrame:
    """Merge ``batch`` into ``table`` by ``key``: its rows replace stored rows of the same key.

    Only the buckets that the batch touches are written again, and all of them are committed at once.
    ``bucket`` is an integer computed from the key alone, the same in every merge. With ranges of a growing id, a batch
    of new and recent rows leaves all older ranges as they are. Null keys count as equal, so that a rerun adds nothing.
    """
    fresh = latest_per_key(batch, key, order).withColumn(table.bucket_col, bucket.cast("int"))
    current = table.current_version()
    if current is None:
        table.commit(1, fresh, None, None)
    else:
        touched = sorted(r[0] for r in fresh.select(table.bucket_col).distinct().collect())
        stored, new = table.read(current, touched).alias("stored"), fresh.select(*key).alias("new")
        same = reduce(Column.__and__, [F.col(f"stored.{k}").eqNullSafe(F.col(f"new.{k}")) for k in key])
        table.commit(current + 1, stored.join(new, same, "left_anti").unionByName(fresh), touched, current)
    return table.read().drop(table.bucket_col)


def refresh_table(store: TableStore, name: str, build: Callable[[], DataFrame], trigger: str,
                  max_age_hours: float = 24.0, now: float | None = None) -> tuple[DataFrame, bool]:
    """Rebuild ``name`` from ``build()`` when absent, when ``trigger`` changed, or when older than the limit.

    Returns the stored rows and whether a rebuild happened. The build time and trigger value are stored with
    the version, and the rebuild replaces the table atomically.
    """
    now = time.time() if now is None else now
    meta = store.metadata(name)
    stale = (meta is None or meta.get("trigger") != trigger
             or now - float(meta.get("built_at", 0)) > max_age_hours * 3600)
    if stale:
        store.write_version(name, build(), metadata={"trigger": trigger, "built_at": now})
    return store.read(name), stale
