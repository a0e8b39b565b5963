"""Ingest of raw trips and of daily visit shards into stored tables, partitioned by month and by day."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.trips import validate_trips
from tessera.sources.store import BucketedTable

#: Integer key of a pickup month (yyyymm); the stored table keeps one bucket folder per month.
MONTH_KEY = "pickup_month_key"


def batch_key(raw: DataFrame) -> str:
    """A stable name for an input batch, from the files it reads (the same files give the same key)."""
    return hashlib.sha1("\n".join(sorted(raw.inputFiles())).encode()).hexdigest()[:16]


def ingest_trips(spark: SparkSession, raw: DataFrame, table: BucketedTable, quarantine_path: str,
                 batch: str | None = None) -> DataFrame:
    """Validate ``raw``, quarantine bad rows with their reason, and add the valid distinct rows to ``table``.

    Only the pickup months present in the batch are rewritten: their stored rows are read, united with
    the batch and deduplicated, and written as the next version; other months carry over untouched. A
    rerun therefore adds nothing. Rejected rows are written under the batch's key in the quarantine
    folder, so re-running a batch replaces its quarantine instead of repeating it.
    """
    valid, bad = validate_trips(raw)
    keyed = valid.withColumn(MONTH_KEY, (F.year("pickup_month") * 100 + F.month("pickup_month")).cast("int"))
    batch = batch or batch_key(raw)
    bad.withColumn("batch", F.lit(batch)).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch}")
    current = table.current_version()
    keyed = keyed.persist()
    try:
        touched = sorted(r[0] for r in keyed.select(MONTH_KEY).distinct().collect())
        rows = keyed if current is None else table.read(current, touched).unionByName(keyed).distinct()
        table.commit((current or 0) + 1, rows, None if current is None else touched, current)
    finally:
        keyed.unpersist()
    return table.read().drop(MONTH_KEY)


#: Integer key of a visit's day (yyyymmdd, 0 for anything else); the stored table keeps one folder per day.
DAY_KEY = "visit_day_key"


def ingest_visits(spark: SparkSession, rows: DataFrame, table: BucketedTable) -> DataFrame:
    """Add the visits of one or more daily shards to ``table`` and return all its visits, each once.

    Rows that are equal in all columns but the shard, nested records and their order included, are one visit, which
    keeps the smallest shard. Only the days present in ``rows`` are read and written again, so a late visit touches
    its own day alone. Shards may come in any order, together or one by one, and again: the table is the same.
    """
    keyed = rows.withColumn(DAY_KEY, F.coalesce(F.expr("try_cast(date AS int)"), F.lit(0)))
    current = table.current_version()
    days = sorted(r[0] for r in keyed.select(DAY_KEY).distinct().collect())
    known = keyed if current is None else table.read(current, days).unionByName(keyed)
    content = [c for c in known.columns if c != "table_suffix"]
    visits = known.groupBy(*content).agg(F.min("table_suffix").alias("table_suffix")).select(*known.columns)
    table.commit((current or 0) + 1, visits, None if current is None else days, current)
    return table.read().drop(DAY_KEY)
