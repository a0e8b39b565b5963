"""Stored tables: keyed merges, refresh on change, ingest accounting, versioned index updates."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from tessera.operators import trips as T
from tessera.sources.ingest import DAY_KEY, MONTH_KEY, ingest_trips, ingest_visits
from tessera.sources.merge import upsert
from tessera.sources.store import BucketedTable, TableStore


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="tessera-store-"))


def test_upsert_rerun_is_a_no_op_and_later_batches_replace(spark, sf01):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="tessera-items-"), "items", "id_range")
    id_range = F.floor(F.col("id") / 500)
    items = spark.read.parquet(f"{sf01}/shop_order_items.parquet")
    first = sorted(map(tuple, upsert(table, items, ["id"], id_range).collect()))
    again = sorted(map(tuple, upsert(table, items, ["id"], id_range).collect()))
    assert first == again and len(first) == items.select("id").distinct().count()
    changed = items.limit(3).withColumn("status", F.lit("Refunded"))
    after = upsert(table, changed, ["id"], id_range)
    assert after.count() == len(first)
    assert after.filter(F.col("status") == "Refunded").count() == changed.select("id").distinct().count()


def test_merge_rewrites_only_the_ranges_of_its_keys(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="tessera-ranges-"), "items", "id_range")
    merge = lambda rows: sorted(map(tuple, upsert(
        table, spark.createDataFrame(rows, "id long, status string"), ["id"], F.coalesce(F.floor(F.col("id") / 10), F.lit(-1))).collect()), key=repr)
    # made-up items, some repeated and some without an id
    first = [(1, "sold"), (1, "sold"), (12, "sold"), (25, None), (None, "lost"), (None, "lost")]
    want = sorted(set(first), key=repr)
    assert merge(first) == want and merge(first) == want
    assert merge([(12, "returned"), (31, "sold")]) == sorted({*want, (12, "returned"), (31, "sold")} - {(12, "sold")}, key=repr)
    assert table.manifest(3)["buckets"] == {"-1": 2, "0": 2, "1": 3, "2": 2, "3": 3}
    assert len(merge([])) == 5


def test_ingest_accounts_for_every_row_and_rerun_adds_nothing(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/taxi_trips.parquet")
    valid, bad = T.validate_trips(raw)
    n_valid_rows = raw.count() - bad.count()
    assert valid.count() <= n_valid_rows
    assert raw.count() == bad.count() + raw.withColumn("r", T.ingest_reason()).filter("r IS NULL").count()
    base = tempfile.mkdtemp(prefix="tessera-ingest-")
    table = BucketedTable(spark, base, "trips", MONTH_KEY)
    first = ingest_trips(spark, raw, table, f"{base}/quarantine").count()
    second = ingest_trips(spark, raw, table, f"{base}/quarantine").count()
    assert first == second == valid.count()
    assert spark.read.parquet(f"{base}/quarantine").count() == bad.count()
    # a later batch touching one month rewrites only that month
    one = raw.filter(F.date_trunc("month", "pickup_datetime") == F.lit("2015-03-01").cast("timestamp"))
    ingest_trips(spark, one.limit(5), table, f"{base}/quarantine", batch="march")
    changed = {b for b, v in table.manifest(table.current_version())["buckets"].items() if v == 3}
    assert changed <= {"201503"}
    reasons = {r[0] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {name for name, _ in T.ingest_rules()}


def test_visits_are_the_same_in_any_order_of_loading(spark, sf01):
    sessions = spark.read.parquet(f"{sf01}/web_sessions.parquet")
    base = tempfile.mkdtemp(prefix="tessera-visits-")
    whole = BucketedTable(spark, base, "whole", DAY_KEY)
    want = sorted(map(repr, ingest_visits(spark, sessions, whole).collect()))
    content = [c for c in sessions.columns if c != "table_suffix"]
    assert len(want) == sessions.select(*content).distinct().count()
    # loads of some days each, the latest first, and one of them twice
    shards = BucketedTable(spark, base, "shards", DAY_KEY)
    for lo, hi in [("20170501", "2018"), ("20161101", "20170430"), ("2016", "20161031"), ("20161101", "20170430")]:
        got = ingest_visits(spark, sessions.filter(F.col("table_suffix").between(lo, hi)), shards)
    assert got.columns == sessions.columns and sorted(map(repr, got.collect())) == want


def test_late_visit_rewrites_its_own_day_only(spark):
    schema = ("fullVisitorId string, date string, hits array<struct<n:int,tags:array<string>>>, table_suffix string")
    # made-up visits that differ in the order of nested values, in nulls or in case only
    rows = [("a", "20170101", [(1, ["x", "y"])], "20170101"), ("a", "20170101", [(1, ["y", "x"])], "20170101"),
            ("a", "20170101", [(1, None)], "20170102"), ("a", "20170101", None, "20170101"), ("A", "20170101", None, "20170101"),
            ("b", "20170102", [], "20170102"), ("b", "20170102", None, "20170102")]
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="tessera-visits-"), "late", DAY_KEY)
    assert ingest_visits(spark, spark.createDataFrame(rows, schema), table).count() == 7
    late = [("a", "20170101", [(1, None)], "20170101"), ("c", "20170101", None, "20170103")]
    visits = ingest_visits(spark, spark.createDataFrame(late, schema), table)
    assert visits.count() == 8 and visits.filter("table_suffix = '20170102'").count() == 2
    assert table.manifest(2)["buckets"] == {"20170101": 2, "20170102": 1}


def test_large_bucket_is_written_by_several_tasks(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="tessera-large-"), "t", "month")
    rows = spark.range(400_000).selectExpr("id", "cast(if(id % 100 = 0, 1, 2) as int) as month", "sha2(string(id), 256) as text")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    try:
        table.commit(1, rows, None, None)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    files = [set(r[0] for r in table.read(1, [m]).select(F.input_file_name()).distinct().collect()) for m in (1, 2)]
    assert len(files[0]) <= 2 < len(files[1]) and table.read().count() == 400_000
