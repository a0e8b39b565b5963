"""Web-session analytics: conversion, product revenue, return-purchase labels and training features.

Sessions are one row per visit with nested ``totals``, ``device``, ``geoNetwork``, ``trafficSource`` records
and a two-level repeated ``hits -> product`` record. Every operator selects the nested fields it needs
first, so the Parquet scan reads only those leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import scan_shards


def conversion_rate(sessions: DataFrame) -> DataFrame:
    """Distinct visitors, distinct purchasers (``transactions`` not NULL, 0 included) and their ratio.

    One aggregation per visitor (map-side combined, so a crawler visitor with many visits costs little),
    then a one-row global aggregate: no double count-distinct expansion of the input.
    """
    per_visitor = (sessions
                   .select("fullVisitorId", F.col("totals.transactions").isNotNull().alias("bought"))
                   .groupBy("fullVisitorId")
                   .agg(F.max(F.col("bought").cast("int")).alias("bought")))
    return (per_visitor.agg(F.count(F.lit(1)).alias("total_visitors"),
                            F.sum("bought").cast("long").alias("total_purchasers"))
            .withColumn("conversion_rate",
                        F.col("total_purchasers").cast("double") / F.col("total_visitors")))


PRODUCT_FIELDS = ["v2ProductName", "v2ProductCategory", "productQuantity", "localProductRevenue"]

#: The part of the session schema that product analytics reads: hits -> product -> the four fields.
PRODUCT_SCHEMA = T.StructType([T.StructField("hits", T.ArrayType(T.StructType([
    T.StructField("product", T.ArrayType(T.StructType([
        T.StructField("v2ProductName", T.StringType()), T.StructField("v2ProductCategory", T.StringType()),
        T.StructField("productQuantity", T.LongType()), T.StructField("localProductRevenue", T.LongType()),
    ])))])))])


def product_rows(sessions: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per product element of every hit; sessions without hits or products add nothing.

    Only ``fields`` leave the operator. Catalyst prunes ``hits`` down to ``product`` but not the struct
    fields behind two explodes; reading the table with ``PRODUCT_SCHEMA`` limits the scan to the four leaves.
    """
    return (sessions.select(F.explode(F.col("hits.product")).alias("products"))
            .select(F.explode("products").alias("p"))
            .select(*[F.col(f"p.{f}").alias(f) for f in (fields or PRODUCT_FIELDS)]))


def top_products(sessions: DataFrame, k: int = 5) -> DataFrame:
    """Units and revenue (micro-units / 1e6, 2 places) per product name and category; the ``k`` best.

    The grouped aggregate is partial on the map side; the top-k is a ``TakeOrderedAndProject`` that keeps
    only ``k`` rows per task, with name and category as tie-breaks.
    """
    agg = (product_rows(sessions)
           .groupBy("v2ProductName", "v2ProductCategory")
           .agg(F.sum("productQuantity").alias("units_sold"),
                F.round(F.sum("localProductRevenue") / 1e6, 2).alias("revenue")))
    return agg.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("v2ProductName"),
                       F.asc_nulls_first("v2ProductCategory")).limit(k)


def return_buyer_labels(sessions: DataFrame) -> DataFrame:
    """Per visitor: 1 if any visit has ``transactions > 0`` and ``newVisits`` NULL (a return visit), else 0."""
    qualifies = (F.col("totals.transactions") > 0) & F.col("totals.newVisits").isNull()
    return (sessions.select("fullVisitorId", F.coalesce(qualifies, F.lit(False)).cast("int").alias("q"))
            .groupBy("fullVisitorId")
            .agg(F.max("q").alias("will_buy_on_return_visit")))


def label_distribution(labels: DataFrame, label: str = "will_buy_on_return_visit") -> DataFrame:
    """Distinct visitors per label value."""
    return labels.groupBy(label).agg(F.count_distinct("fullVisitorId").alias("visitors"))


def _first_visits(sessions: DataFrame, lo: str, hi: str) -> DataFrame:
    return sessions.filter((F.col("totals.newVisits") == 1) & F.col("date").between(F.lit(lo), F.lit(hi)))


def first_visit_features(sessions: DataFrame, lo: str = "20160801", hi: str = "20170430",
                         labels: DataFrame | None = None) -> DataFrame:
    """Bounces and time on site (NULL as 0) of first visits in ``[lo, hi]``, with the visitor's label.

    The label is computed over all dates. Only the filtered first visits and the per-visitor labels are
    shuffled for the join, never the full session table; skewed visitors are split by adaptive execution.
    """
    labels = labels if labels is not None else return_buyer_labels(sessions)
    rows = (_first_visits(sessions, lo, hi)
            .select("fullVisitorId",
                    F.coalesce("totals.bounces", F.lit(0)).alias("bounces"),
                    F.coalesce("totals.timeOnSite", F.lit(0)).alias("time_on_site")))
    return rows.join(labels, "fullVisitorId").select("bounces", "time_on_site", "will_buy_on_return_visit")


def session_features(sessions: DataFrame, lo: str = "20160801", hi: str = "20170430",
                     labels: DataFrame | None = None) -> DataFrame:
    """Richer training rows, one per first-visit session ``(fullVisitorId, visitId)`` with hits.

    Funnel progress is the largest action code over the session's hits, taken on the array itself
    (no explode and regroup). Source fields come from the session's earliest row (ties: smallest shard),
    via ``min`` over a struct that starts with the ordering keys, which aggregates partially per task.
    """
    labels = labels if labels is not None else return_buyer_labels(sessions)
    # Field extraction on the array (one action code per hit) lets the scan read just that leaf of hits.
    actions = F.col("hits.eCommerceAction.action_type")
    codes = F.transform(actions, lambda a: a.try_cast("long"))
    rows = (_first_visits(sessions, lo, hi)
            .filter(F.size(actions) > 0)
            .select("fullVisitorId", "visitId",
                    F.array_max(codes).alias("progress"),
                    F.coalesce("totals.bounces", F.lit(0)).alias("bounces"),
                    F.coalesce("totals.timeOnSite", F.lit(0)).alias("time_on_site"),
                    F.coalesce("totals.pageviews", F.lit(0)).alias("pageviews"),
                    F.struct(F.col("visitStartTime").alias("t"), F.col("table_suffix").alias("s"),
                             F.col("trafficSource.source").alias("source"),
                             F.col("trafficSource.medium").alias("medium"),
                             F.col("channelGrouping").alias("channelGrouping"),
                             F.col("device.deviceCategory").alias("deviceCategory"),
                             F.coalesce("geoNetwork.country", F.lit("")).alias("country")).alias("first")))
    per_session = (rows.groupBy("fullVisitorId", "visitId")
                   .agg(F.max("progress").alias("latest_ecommerce_progress"),
                        F.max("bounces").alias("bounces"),
                        F.max("time_on_site").alias("time_on_site"),
                        F.max("pageviews").alias("pageviews"),
                        F.min("first").alias("first")))
    return (per_session.join(labels, "fullVisitorId")
            .select("fullVisitorId", "visitId", "will_buy_on_return_visit", "latest_ecommerce_progress",
                    "bounces", "time_on_site", "pageviews", "first.source", "first.medium",
                    "first.channelGrouping", "first.deviceCategory", "first.country"))


def purchase_features(sessions: DataFrame, lo: str = "20160801", hi: str = "20170631",
                      keep: list[str] | None = None) -> DataFrame:
    """Per-session purchase label (``transactions`` not NULL) with OS, mobile flag, country and page views.

    ``keep`` adds pass-through columns (for example visitor and visit IDs when scoring).
    """
    extra = [F.col(c) for c in (keep or [])]
    return (scan_shards(sessions, lo, hi)
            .select(*extra,
                    F.when(F.col("totals.transactions").isNull(), 0).otherwise(1).alias("label"),
                    F.coalesce("device.operatingSystem", F.lit("")).alias("os"),
                    F.col("device.isMobile").alias("is_mobile"),
                    F.coalesce("geoNetwork.country", F.lit("")).alias("country"),
                    F.coalesce("totals.pageviews", F.lit(0)).alias("pageviews")))


def predicted_totals(scored: DataFrame, by: str, prediction: str, k: int = 10) -> DataFrame:
    """Sum of predicted labels per ``by`` value; the ``k`` largest sums, ties to the smaller key."""
    return (scored.groupBy(by)
            .agg(F.sum(prediction).cast("long").alias("total_predicted_purchases"))
            .orderBy(F.desc("total_predicted_purchases"), F.asc(by)).limit(k))


def purchase_funnel(sessions: DataFrame, steps: int = 6) -> DataFrame:
    """Per channel and step from 1 on: how many sessions get at least so far, and their share of all.

    A session is a visitor and visit id, however often it was exported; it gets as far as the largest action code of
    all its hits, and belongs to the channel of its earliest row. Codes that are no numbers do not count.
    """
    codes = F.transform("hits.eCommerceAction.action_type", lambda code: code.try_cast("long"))
    first_row = F.min(F.struct("visitStartTime", "table_suffix", "channelGrouping"))["channelGrouping"]
    reached = (sessions.select("fullVisitorId", "visitId", "visitStartTime", "table_suffix", "channelGrouping",
                               F.array_max(codes).alias("progress"))
               .groupBy("fullVisitorId", "visitId")
               .agg(first_row.alias("channelGrouping"), F.max("progress").alias("progress")))
    counts = reached.groupBy("channelGrouping").agg(
        F.count(F.lit(1)).alias("all"),
        F.array(*[F.struct(F.lit(s).alias("step"), F.count_if(F.col("progress") >= s).alias("sessions"))
                  for s in range(1, steps + 1)]).alias("reached"))
    return (counts.select("channelGrouping", "all", F.inline("reached"))
            .select("channelGrouping", "step", "sessions", (F.col("sessions") / F.col("all")).alias("share")))
