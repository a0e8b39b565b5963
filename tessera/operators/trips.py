"""Metered-trip analytics: monthly volume, speed by hour, fare-regression features and ingest validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import hash_bucket, safe_divide, weekday_name

#: City bounding box for clean trips: both ends strictly inside these longitude and latitude ranges.
CITY_LON = (-75.0, -73.0)
CITY_LAT = (40.0, 42.0)


def trips_per_month(trips: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Row count per UTC calendar month of pickup, sorted by month."""
    return (trips.groupBy(F.date_trunc("month", F.col(ts)).alias("month"))
            .agg(F.count(F.lit(1)).alias("trips")).orderBy("month"))


def speed_by_hour(trips: DataFrame) -> DataFrame:
    """Mean per-trip speed (mph, 1 place) per pickup hour over plausible trips.

    A trip qualifies with positive distance, fare per mile in [2, 10] and dropoff after pickup. Speed is
    distance over whole elapsed seconds times 3600; a zero-second trip gives no speed (``try_divide``).
    """
    seconds = F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    ok = ((F.col("trip_distance") > 0)
          & safe_divide("fare_amount", "trip_distance").between(2, 10)
          & (F.col("dropoff_datetime") > F.col("pickup_datetime")))
    return (trips.filter(ok)
            .groupBy(F.hour("pickup_datetime").alias("hour"))
            .agg(F.round(F.avg(safe_divide(F.col("trip_distance"), seconds) * 3600), 1).alias("speed"))
            .select(F.col("hour").cast("int"), "speed"))


def _fare_columns() -> list[Column]:
    return [(F.col("tolls_amount") + F.col("fare_amount")).alias("total_fare"),
            weekday_name("pickup_datetime").alias("dayofweek"),
            F.hour("pickup_datetime").cast("int").alias("hourofday"),
            F.col("pickup_longitude").alias("pickuplon"), F.col("pickup_latitude").alias("pickuplat"),
            F.col("dropoff_longitude").alias("dropofflon"), F.col("dropoff_latitude").alias("dropofflat"),
            F.col("passenger_count").alias("passengers")]


def fare_features(trips: DataFrame, buckets: int = 1000) -> DataFrame:
    """Fare-regression rows with a repeatable hash bucket of the pickup time's text."""
    return (trips.filter((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
            .select(*_fare_columns(), hash_bucket("pickup_datetime", buckets).alias("bucket")))


def in_city(lon: str, lat: str) -> Column:
    return ((F.col(lon) > CITY_LON[0]) & (F.col(lon) < CITY_LON[1])
            & (F.col(lat) > CITY_LAT[0]) & (F.col(lat) < CITY_LAT[1]))


def displacement(df: DataFrame) -> DataFrame:
    """Straight-line displacement in degrees and absolute change of each coordinate."""
    dlon = F.col("dropofflon") - F.col("pickuplon")
    dlat = F.col("dropofflat") - F.col("pickuplat")
    return df.withColumns({"euclidean": F.sqrt(dlat * dlat + dlon * dlon),
                           "londiff": F.abs(dlon), "latdiff": F.abs(dlat)})


def clean_trips(trips: DataFrame, fare_lo: float = 6.0, fare_hi: float = 200.0) -> DataFrame:
    """Trips with positive distance, fare in ``[fare_lo, fare_hi]`` and both ends inside the city box."""
    return trips.filter((F.col("trip_distance") > 0)
                        & F.col("fare_amount").between(fare_lo, fare_hi)
                        & in_city("pickup_longitude", "pickup_latitude")
                        & in_city("dropoff_longitude", "dropoff_latitude"))


def clean_trip_features(trips: DataFrame, with_bucket: bool = False, buckets: int = 1000) -> DataFrame:
    """Fare features of clean trips plus displacement features (and the split bucket if asked)."""
    cols = _fare_columns() + ([hash_bucket("pickup_datetime", buckets).alias("bucket")] if with_bucket else [])
    return displacement(clean_trips(trips).select(*cols))


def ingest_rules(start: str = "2014-01-01", end: str = "2017-01-01") -> list[tuple[str, Column]]:
    """Ingest rules, checked in this order; the first one a row fails is its quarantine reason.

    Pickups must lie in ``[start, end)`` (UTC).
    """
    return [
        ("pickup_out_of_period", (F.col("pickup_datetime") >= F.lit(start).cast("timestamp"))
         & (F.col("pickup_datetime") < F.lit(end).cast("timestamp"))),
        ("dropoff_missing", F.col("dropoff_datetime").isNotNull()),
        ("dropoff_not_after_pickup", F.col("dropoff_datetime") > F.col("pickup_datetime")),
        ("distance_not_positive", F.col("trip_distance") > 0),
        ("fare_not_positive", F.col("fare_amount") > 0),
        ("coordinates_missing", F.col("pickup_longitude").isNotNull() & F.col("pickup_latitude").isNotNull()
         & F.col("dropoff_longitude").isNotNull() & F.col("dropoff_latitude").isNotNull()),
    ]


def ingest_reason(rules: list[tuple[str, Column]] | None = None) -> Column:
    """NULL for a valid row, else the name of the first failed rule (a NULL test counts as failed)."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(rules or ingest_rules()):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def validate_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw trips into (valid distinct rows with ``pickup_month``, quarantined rows with ``reason``).

    Both outputs come from one scan with the reason computed once per row; exact repeats of valid rows
    collapse to one (a hash aggregate over the full row, combined per task before the shuffle).
    """
    tagged = trips.withColumn("_reason", ingest_reason())
    valid = (tagged.filter(F.col("_reason").isNull()).drop("_reason").distinct()
             .withColumn("pickup_month", F.date_trunc("month", "pickup_datetime")))
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, bad
