"""Trip jobs over the ``taxi_trips`` table of a data folder (see ``tessera.plans.web`` for conventions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models as M
from tessera.operators import trips as T
from tessera.plans.stored import model_for
from tessera.sources import ingest
from tessera.sources.store import BucketedTable, fresh_name, store_root
from tessera.sources.tables import read_table

TRIPS = "taxi_trips"

_TRIP_COLUMNS = ("taxi_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, "
                 "pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, rate_code, "
                 "store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
                 "total_amount")


def trips_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Trips per calendar month of pickup."""
    return T.trips_per_month(read_table(spark, root, TRIPS))


TRIPS_PER_MONTH_SQL = """
SELECT date_trunc('month', pickup_datetime) AS month, count(*) AS trips FROM taxi_trips GROUP BY 1 ORDER BY 1
"""


def speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Average speed by pickup hour over plausible trips."""
    return T.speed_by_hour(read_table(spark, root, TRIPS))


SPEED_BY_HOUR_SQL = """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       round(avg(trip_distance / nullif(date_sub('second', pickup_datetime, dropoff_datetime), 0) * 3600), 1)
         AS speed
FROM taxi_trips
WHERE trip_distance > 0 AND fare_amount / trip_distance BETWEEN 2 AND 10 AND dropoff_datetime > pickup_datetime
GROUP BY 1
"""

_FARE_SQL_COLUMNS = """
       tolls_amount + fare_amount AS total_fare,
       ['Sun','Mon','Tues','Wed','Thurs','Fri','Sat'][dayofweek(pickup_datetime) + 1] AS dayofweek,
       CAST(hour(pickup_datetime) AS INTEGER) AS hourofday,
       pickup_longitude AS pickuplon, pickup_latitude AS pickuplat,
       dropoff_longitude AS dropofflon, dropoff_latitude AS dropofflat, passenger_count AS passengers"""

_BUCKET_SQL = """CAST(CAST(('0x' || substr(md5(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')), 1, 15))
                  AS UBIGINT) % 1000 AS INTEGER)"""


def fare_features(spark: SparkSession, root: str) -> DataFrame:
    """Fare-regression rows with a 1-in-1000 hash bucket."""
    return T.fare_features(read_table(spark, root, TRIPS))


FARE_FEATURES_SQL = f"""
SELECT {_FARE_SQL_COLUMNS}, {_BUCKET_SQL} AS bucket
FROM taxi_trips WHERE trip_distance > 0 AND fare_amount > 0
"""


def clean_trip_features(spark: SparkSession, root: str) -> DataFrame:
    """Clean in-city trips with displacement features."""
    return T.clean_trip_features(read_table(spark, root, TRIPS))


CLEAN_TRIP_FEATURES_SQL = f"""
SELECT {_FARE_SQL_COLUMNS},
       sqrt((dropoff_latitude - pickup_latitude) ^ 2 + (dropoff_longitude - pickup_longitude) ^ 2) AS euclidean,
       abs(dropoff_longitude - pickup_longitude) AS londiff, abs(dropoff_latitude - pickup_latitude) AS latdiff
FROM taxi_trips
WHERE trip_distance > 0 AND fare_amount BETWEEN 6 AND 200
  AND pickup_longitude > -75 AND pickup_longitude < -73 AND dropoff_longitude > -75 AND dropoff_longitude < -73
  AND pickup_latitude > 40 AND pickup_latitude < 42 AND dropoff_latitude > 40 AND dropoff_latitude < 42
"""


def trip_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw trips into a fresh stored table partitioned by pickup month, quarantining bad rows."""
    base = f"{store_root(spark, 'tables')}/{fresh_name('trips')}"
    table = BucketedTable(spark, base, "valid", ingest.MONTH_KEY)
    return ingest.ingest_trips(spark, read_table(spark, root, TRIPS), table, f"{base}/quarantine")


TRIP_INGEST_SQL = f"""
SELECT DISTINCT {_TRIP_COLUMNS}, date_trunc('month', pickup_datetime) AS pickup_month
FROM taxi_trips
WHERE pickup_datetime >= TIMESTAMPTZ '2014-01-01 00:00:00+00' AND pickup_datetime < TIMESTAMPTZ '2017-01-01 00:00:00+00'
  AND dropoff_datetime > pickup_datetime AND trip_distance > 0 AND fare_amount > 0
  AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
  AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
"""


# --- models -------------------------------------------------------------------------------------------

FARE_SPEC = M.FeatureSpec(numeric=["hourofday", "pickuplon", "pickuplat", "dropofflon", "dropofflat", "passengers"],
                          categorical=["dayofweek"])
DISPLACEMENT_SPEC = M.FeatureSpec(numeric=FARE_SPEC.numeric + ["euclidean", "londiff", "latdiff"],
                                  categorical=["dayofweek"])


def _fit_and_score(rows: DataFrame, spec: M.FeatureSpec):
    rows = rows.filter(F.col("total_fare").isNotNull())
    model = M.fit_regressor(rows.filter(F.col("bucket") == 1), "total_fare", spec)
    scored = M.predict_value(model, rows.filter(F.col("bucket") == 2))
    return model, M.regression_metrics(scored, "total_fare")


def _fare_model(spark: SparkSession, root: str):
    rows = T.fare_features(read_table(spark, root, TRIPS))
    return model_for(spark, "fare_model", root, lambda: _fit_and_score(rows, FARE_SPEC), [TRIPS])


def fare_model(spark: SparkSession, root: str) -> DataFrame:
    """Linear fare regression trained on bucket 1; error on bucket 2. The model is stored with its metrics."""
    return M.metrics_frame(spark, _fare_model(spark, root)[1], M.REGRESSOR_METRICS)


def fare_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with the fare that the stored model predicts."""
    return M.predict_value(_fare_model(spark, root)[0], T.fare_features(read_table(spark, root, TRIPS)), "predicted_total_fare")


def fare_model_compare(spark: SparkSession, root: str) -> DataFrame:
    """Baseline against displacement fare models on the same clean held-out trips."""
    rows = T.clean_trip_features(read_table(spark, root, TRIPS), with_bucket=True)
    frames = []
    for name, spec in [("baseline", FARE_SPEC), ("displacement", DISPLACEMENT_SPEC)]:
        _, metrics = model_for(spark, f"fare_model_{name}", root,
                               lambda spec=spec: _fit_and_score(rows, spec), [TRIPS])
        frames.append(M.metrics_frame(spark, metrics, ["mean_squared_error", "rmse"], {"model_name": name}))
    return frames[0].unionByName(frames[1]).select("model_name", "mean_squared_error", "rmse")
