"""Web-session jobs over the ``web_sessions`` table of a data folder.

Each job takes ``(spark, root)``: the session and the folder holding the tables. The ``*_SQL`` constants
state the same results in plain SQL over views named after the tables; tests run them with DuckDB and
compare.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models as M
from tessera.operators import web
from tessera.plans.stored import model_for
from tessera.sources.ingest import DAY_KEY, ingest_visits
from tessera.sources.store import BucketedTable, fresh_name, store_root
from tessera.sources.tables import read_table

SESSIONS = "web_sessions"


def conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct visitors who ever made a transaction."""
    return web.conversion_rate(read_table(spark, root, SESSIONS))


CONVERSION_RATE_SQL = """
SELECT count(DISTINCT fullVisitorId) AS total_visitors,
       count(DISTINCT CASE WHEN totals.transactions IS NOT NULL THEN fullVisitorId END) AS total_purchasers,
       count(DISTINCT CASE WHEN totals.transactions IS NOT NULL THEN fullVisitorId END)
         / count(DISTINCT fullVisitorId) AS conversion_rate
FROM web_sessions
"""


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The five products with the highest revenue over all hits."""
    return web.top_products(read_table(spark, root, SESSIONS, web.PRODUCT_SCHEMA), k=5)


TOP_PRODUCTS_SQL = """
WITH h AS (SELECT unnest(hits) AS h FROM web_sessions),
     p AS (SELECT unnest(h.product) AS p FROM h)
SELECT p.v2ProductName AS v2ProductName, p.v2ProductCategory AS v2ProductCategory,
       CAST(sum(p.productQuantity) AS BIGINT) AS units_sold,
       round(sum(p.localProductRevenue) / 1e6, 2) AS revenue
FROM p GROUP BY 1, 2
ORDER BY revenue DESC NULLS LAST, v2ProductName ASC NULLS FIRST, v2ProductCategory ASC NULLS FIRST
LIMIT 5
"""


def return_buyer_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor, 1 when they bought on a return visit, else 0."""
    return web.return_buyer_labels(read_table(spark, root, SESSIONS))


_LABELS_CTE = """
labels AS (
  SELECT fullVisitorId,
         CAST(max(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS INTEGER)
           AS will_buy_on_return_visit
  FROM web_sessions GROUP BY fullVisitorId)
"""

RETURN_BUYER_LABELS_SQL = f"WITH {_LABELS_CTE} SELECT * FROM labels"


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per return-purchase label."""
    return web.label_distribution(web.return_buyer_labels(read_table(spark, root, SESSIONS)))


LABEL_DISTRIBUTION_SQL = f"""
WITH {_LABELS_CTE}
SELECT will_buy_on_return_visit, count(DISTINCT fullVisitorId) AS visitors FROM labels GROUP BY 1
"""


def first_visit_features(spark: SparkSession, root: str) -> DataFrame:
    """Baseline training rows of first visits, August 2016 to April 2017."""
    return web.first_visit_features(read_table(spark, root, SESSIONS), "20160801", "20170430")


FIRST_VISIT_FEATURES_SQL = f"""
WITH {_LABELS_CTE}
SELECT coalesce(s.totals.bounces, 0) AS bounces, coalesce(s.totals.timeOnSite, 0) AS time_on_site,
       l.will_buy_on_return_visit
FROM web_sessions s JOIN labels l USING (fullVisitorId)
WHERE s.totals.newVisits = 1 AND s.date BETWEEN '20160801' AND '20170430'
"""


def session_features(spark: SparkSession, root: str) -> DataFrame:
    """Richer training rows per first-visit session, August 2016 to April 2017."""
    return web.session_features(read_table(spark, root, SESSIONS), "20160801", "20170430")


SESSION_FEATURES_SQL = f"""
WITH {_LABELS_CTE},
r AS (
  SELECT fullVisitorId, visitId,
         list_max(list_transform(hits, lambda h: TRY_CAST(h.eCommerceAction.action_type AS BIGINT))) AS progress,
         coalesce(totals.bounces, 0) AS bounces, coalesce(totals.timeOnSite, 0) AS time_on_site,
         coalesce(totals.pageviews, 0) AS pageviews,
         struct_pack(t := visitStartTime, s := table_suffix, source := trafficSource.source,
                     medium := trafficSource.medium, channelGrouping := channelGrouping,
                     deviceCategory := device.deviceCategory,
                     country := coalesce(geoNetwork.country, '')) AS f
  FROM web_sessions
  WHERE totals.newVisits = 1 AND date BETWEEN '20160801' AND '20170430' AND len(hits) > 0),
g AS (
  SELECT fullVisitorId, visitId, max(progress) AS latest_ecommerce_progress, max(bounces) AS bounces,
         max(time_on_site) AS time_on_site, max(pageviews) AS pageviews, min(f) AS f
  FROM r GROUP BY 1, 2)
SELECT g.fullVisitorId, g.visitId, l.will_buy_on_return_visit, g.latest_ecommerce_progress, g.bounces,
       g.time_on_site, g.pageviews, g.f.source AS source, g.f.medium AS medium,
       g.f.channelGrouping AS channelGrouping, g.f.deviceCategory AS deviceCategory, g.f.country AS country
FROM g JOIN labels l USING (fullVisitorId)
"""


def purchase_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-session purchase label and device/country features for shards 20160801..20170631."""
    return web.purchase_features(read_table(spark, root, SESSIONS), "20160801", "20170631")


PURCHASE_FEATURES_SQL = """
SELECT CASE WHEN totals.transactions IS NULL THEN 0 ELSE 1 END::INTEGER AS label,
       coalesce(device.operatingSystem, '') AS os, device.isMobile AS is_mobile,
       coalesce(geoNetwork.country, '') AS country, coalesce(totals.pageviews, 0) AS pageviews
FROM web_sessions WHERE table_suffix BETWEEN '20160801' AND '20170631'
"""


# --- models -------------------------------------------------------------------------------------------

PURCHASE_SPEC = M.FeatureSpec(numeric=["is_mobile", "pageviews"], categorical=["os", "country"])
RETURN_SPEC_BASELINE = M.FeatureSpec(numeric=["bounces", "time_on_site"], categorical=[])
RETURN_SPEC_SESSION = M.FeatureSpec(
    numeric=["latest_ecommerce_progress", "bounces", "time_on_site", "pageviews"],
    categorical=["channelGrouping", "deviceCategory", "country"], hashed=["source", "medium"])


def stored_purchase_model(spark: SparkSession, root: str):
    sessions = read_table(spark, root, SESSIONS)

    def train():
        model = M.fit_classifier(web.purchase_features(sessions, "20160801", "20170631"), "label", 1,
                                 PURCHASE_SPEC)
        held_out = web.purchase_features(sessions.filter(F.col("table_suffix") > "20170631"),
                                         "00000000", "99999999")
        metrics = M.classification_metrics(M.predict_proba(model, held_out), F.col("label"))
        return model, metrics

    return model_for(spark, "purchase_model", root, train, [SESSIONS])


def purchase_model(spark: SparkSession, root: str) -> DataFrame:
    """Train (or reuse) the stored purchase classifier; its held-out metrics with a quality grade."""
    _, metrics = stored_purchase_model(spark, root)
    return M.with_grade(M.metrics_frame(spark, metrics, M.CLASSIFIER_METRICS))


def _scored_recent(spark: SparkSession, root: str) -> DataFrame:
    model, _ = stored_purchase_model(spark, root)
    rows = web.purchase_features(read_table(spark, root, SESSIONS), "20170701", "20170801", keep=["fullVisitorId"])
    scored = M.predict_proba(model, rows, "probability")
    return scored.withColumn("predicted_label", (F.col("probability") >= 0.5).cast("int"))


def predicted_purchases_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Ten countries with the most predicted purchases in July 2017."""
    return web.predicted_totals(_scored_recent(spark, root), "country", "predicted_label", 10)


def predicted_purchases_by_visitor(spark: SparkSession, root: str) -> DataFrame:
    """Ten visitors with the most predicted purchases in July 2017."""
    return web.predicted_totals(_scored_recent(spark, root), "fullVisitorId", "predicted_label", 10)


def _return_models(spark: SparkSession, root: str):
    sessions = read_table(spark, root, SESSIONS)
    # one row per visitor, reused by the training and evaluation rows of both models
    labels = web.return_buyer_labels(sessions).persist(StorageLevel.MEMORY_AND_DISK)
    builders = {
        "baseline": (lambda lo, hi: web.first_visit_features(sessions, lo, hi, labels), RETURN_SPEC_BASELINE),
        "session_features": (lambda lo, hi: web.session_features(sessions, lo, hi, labels)
                             .drop("fullVisitorId", "visitId"), RETURN_SPEC_SESSION),
    }
    out = {}
    for name, (build, spec) in builders.items():
        def train(build=build, spec=spec):
            model = M.fit_classifier(build("20160801", "20170430"), "will_buy_on_return_visit", 1, spec)
            scored = M.predict_proba(model, build("20170501", "20170630"))
            return model, M.classification_metrics(scored, F.col("will_buy_on_return_visit"))
        out[name] = model_for(spark, f"return_buyer_{name}", root, train, [SESSIONS])
    labels.unpersist()
    return out


def return_buyer_model_compare(spark: SparkSession, root: str) -> DataFrame:
    """Held-out ROC AUC and grade of the baseline and the richer return-purchase models."""
    models = _return_models(spark, root)
    frames = [M.metrics_frame(spark, metrics, ["roc_auc"], {"model_name": name})
              for name, (_, metrics) in models.items()]
    out = frames[0].unionByName(frames[1])
    return M.with_grade(out).select("model_name", "roc_auc", "model_quality")


def rank_prospects(spark: SparkSession, root: str) -> DataFrame:
    """First visits of July 2017 ranked by the richer model's probability of a later purchase."""
    model, _ = _return_models(spark, root)["session_features"]
    rows = web.session_features(read_table(spark, root, SESSIONS), "20170701", "20170801")
    scored = M.predict_proba(model, rows, "probability")
    return (scored.select("fullVisitorId", "visitId",
                          (F.col("probability") >= 0.5).cast("int").alias("predicted_will_buy_on_return_visit"),
                          "probability")
            .orderBy(F.desc("probability"), "fullVisitorId", "visitId"))


def visit_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load all daily shards into a fresh table that holds each visit once, and list its visits."""
    table = BucketedTable(spark, store_root(spark, "tables"), fresh_name("visits"), DAY_KEY)
    visits = ingest_visits(spark, read_table(spark, root, SESSIONS), table)
    return visits.select(
        "fullVisitorId", "visitId", "visitNumber", "visitStartTime", "date", "channelGrouping", "totals.pageviews",
        "totals.timeOnSite", "totals.transactions", "totals.transactionRevenue", "device.browser", "device.operatingSystem",
        "geoNetwork.country", "geoNetwork.city", "trafficSource.source", "trafficSource.medium",
        F.col("hits.page.pagePath").alias("page_paths"), "table_suffix")


VISIT_INGEST_SQL = """
WITH v AS (SELECT * EXCLUDE (table_suffix), min(table_suffix) AS table_suffix FROM web_sessions GROUP BY ALL)
SELECT fullVisitorId, visitId, visitNumber, visitStartTime, date, channelGrouping, totals.pageviews, totals.timeOnSite,
       totals.transactions, totals.transactionRevenue, device.browser, device.operatingSystem, geoNetwork.country,
       geoNetwork.city, trafficSource.source, trafficSource.medium,
       list_transform(hits, lambda h: h.page.pagePath) AS page_paths, table_suffix
FROM v
"""


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per traffic channel that reach each step towards a purchase."""
    return web.purchase_funnel(read_table(spark, root, SESSIONS))


PURCHASE_FUNNEL_SQL = """
WITH r AS (SELECT fullVisitorId, visitId, channelGrouping, visitStartTime, table_suffix,
                  list_max(list_transform(hits, lambda h: TRY_CAST(h.eCommerceAction.action_type AS BIGINT))) AS progress
           FROM web_sessions),
s AS (SELECT first(channelGrouping ORDER BY visitStartTime, table_suffix, channelGrouping) AS channelGrouping,
             coalesce(max(progress), 0) AS progress FROM r GROUP BY fullVisitorId, visitId)
SELECT channelGrouping, CAST(step AS INTEGER) AS step, count(*) FILTER (progress >= step) AS sessions,
       count(*) FILTER (progress >= step) / count(*) AS share
FROM s, range(1, 7) t(step) GROUP BY ALL
"""
