"""The taxi big-tip preset: which columns are features, and how each is transformed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.dates import seconds_of, utc_hour, utc_month, utc_weekday
from skein.functions.hashing import selection_chance

TRIPS = "taxi_trips"
SCORES = "trip_scores"
REQUESTS = "trip_requests"
REQUEST_TIPS = "request_tips"

ROW_ID = "row_id"
LABEL_KEY = "tips"

# Columns of the base feature query, in the order it returns them (row key first).
BASE_QUERY_COLUMNS = [
    "row_id", "pickup_community_area", "fare", "trip_start_month", "trip_start_hour", "trip_start_day",
    "trip_start_timestamp", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
    "trip_miles", "pickup_census_tract", "dropoff_census_tract", "payment_type", "company", "trip_seconds",
    "dropoff_community_area", "tips",
]
FEATURES = BASE_QUERY_COLUMNS[1:]
STRING_FEATURES = ["payment_type", "company"]
NUMERIC_FEATURES = [c for c in FEATURES if c not in STRING_FEATURES]

# Transform roles.
DENSE_FLOAT_FEATURES = ["trip_miles", "fare", "trip_seconds"]
VOCAB_FEATURES = ["payment_type", "company"]
VOCAB_SIZE = 1000
OOV_SIZE = 10
BUCKET_FEATURES = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
FEATURE_BUCKET_COUNT = 10
CATEGORICAL_FEATURES = [
    "trip_start_hour", "trip_start_day", "trip_start_month", "pickup_census_tract", "dropoff_census_tract",
    "pickup_community_area", "dropoff_community_area",
]
# Identity bucket counts of the first three categorical features; the model zips the seven
# categorical keys with these three sizes, so tract and area columns are not model inputs.
CATEGORICAL_BUCKET_COUNTS = [24, 31, 12]

TRANSFORMED_COLUMNS = (
    [f"{c}_xf" for c in DENSE_FLOAT_FEATURES]
    + [f"{c}_xf" for c in VOCAB_FEATURES]
    + [f"{c}_xf" for c in BUCKET_FEATURES]
    + [f"{c}_xf" for c in CATEGORICAL_FEATURES]
    + [f"{LABEL_KEY}_xf"]
)

# Default dataset parameters: sample rate and share of the sample used for training.
SAMPLE_RATE = 0.1
SMALL_SAMPLE_RATE = 0.0001
TRAIN_FRACTION = 0.75

# Widths of the dense network's hidden layers.
HIDDEN_UNITS = [100, 70, 48, 34]


def trip_base_query(trips: DataFrame) -> DataFrame:
    """Raw trips as examples: the row key, 18 features (with the tip) and nothing else.

    The start time becomes UTC month, hour, weekday (Sunday 1) and whole epoch seconds;
    every other column keeps its value, NULL, NaN, case and white space included.
    """
    seconds = seconds_of(trips, "trip_start_timestamp")
    derived: dict[str, Column] = {
        "row_id": F.col("unique_key"),
        "trip_start_month": utc_month(seconds),
        "trip_start_hour": utc_hour(seconds),
        "trip_start_day": utc_weekday(seconds),
        "trip_start_timestamp": seconds,
    }
    columns = []
    for name in BASE_QUERY_COLUMNS:
        columns.append(derived[name].alias(name) if name in derived else F.col(name))
    return trips.select(*columns)


def with_chance(df: DataFrame, key: str = ROW_ID) -> DataFrame:
    """Add the key's selection chance ``u``."""
    return df.withColumn("selection_chance", selection_chance(F.col(key)))


# The base feature query as Spark SQL text over a view named ``taxi_trips``; the same rows as
# ``trip_base_query``.  Calendar parts come from UTC epoch seconds, so the session time zone
# does not matter.
TRIP_BASE_QUERY_SPARK_SQL = """
WITH t AS (SELECT *, unix_seconds(trip_start_timestamp) AS _s FROM taxi_trips)
SELECT unique_key AS row_id, pickup_community_area, fare,
       CAST(month(date_from_unix_date(CAST(floor(_s / 86400) AS INT))) AS BIGINT) AS trip_start_month,
       CAST(floor(pmod(_s, 86400) / 3600) AS BIGINT) AS trip_start_hour,
       CAST(dayofweek(date_from_unix_date(CAST(floor(_s / 86400) AS INT))) AS BIGINT) AS trip_start_day,
       _s AS trip_start_timestamp,
       pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, trip_miles,
       pickup_census_tract, dropoff_census_tract, payment_type, company, trip_seconds,
       dropoff_community_area, tips
FROM t
"""


def trips_from_query(spark, trips: DataFrame, query: str = TRIP_BASE_QUERY_SPARK_SQL) -> DataFrame:
    """Rows of a user's SQL query over the trips table (registered as the view ``taxi_trips``)."""
    from skein.sources.tables import query_source

    return query_source(spark, query, {TRIPS: trips})
