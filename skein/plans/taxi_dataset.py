"""Taxi dataset queries: base features, sampling and splitting, labels and the big-tip share.

Every function named after a report takes ``(spark, tables)``, where ``tables`` is the folder
holding the Parquet tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.dates import seconds_of, utc_hour, utc_month, utc_weekday
from skein.functions.hashing import selection_chance
from skein.functions.values import big_tip_label, fill_missing, identity_bucket
from skein.operators.columns import drop_columns, to_examples
from skein.operators.sampling import TRAIN, hash_sample, hash_split, shuffle_rows, split_by_chance
from skein.plans import taxi_preset as P
from skein.sources.tables import read_table


def trips_table(spark: SparkSession, tables: str) -> DataFrame:
    """The raw trips table."""
    return read_table(spark, tables, P.TRIPS)


def sampled_examples(trips: DataFrame, rate: float = P.SAMPLE_RATE, fraction: float = P.TRAIN_FRACTION,
                     keep_key: bool = False) -> DataFrame:
    """Hash-sampled, split examples: ``split`` then the 18 features, doubles as 32-bit float.

    The sample keeps rows whose key's selection chance is below ``rate``; 'eval' rows are
    those above ``rate * fraction``.  Copies of a row share the key, so they stay together.
    The key and the chance are dropped unless ``keep_key`` is set (then ``row_id`` stays).
    """
    base = P.trip_base_query(trips).withColumn("_u", selection_chance(F.col(P.ROW_ID)))
    split = hash_split(base, "_u", rate, fraction)
    ordered = split.select("split", *P.BASE_QUERY_COLUMNS, "_u")
    dropped = drop_columns(ordered, ["_u"] if keep_key else ["_u", P.ROW_ID])
    return to_examples(dropped, exclude=["split", P.ROW_ID])


def shuffled_examples(trips: DataFrame, rate: float = P.SAMPLE_RATE, fraction: float = P.TRAIN_FRACTION,
                      salt: int = 0) -> DataFrame:
    """The sampled examples redistributed by a salted hash of the trip key, key dropped."""
    keyed = sampled_examples(trips, rate, fraction, keep_key=True)
    return shuffle_rows(keyed, [P.ROW_ID], salt=salt).drop(P.ROW_ID)


def trip_base_query_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every trip through the base feature query (row key, 18 features, tip)."""
    return P.trip_base_query(trips_table(spark, tables))


def trip_date_parts_report(spark: SparkSession, tables: str) -> DataFrame:
    """UTC start month, hour and weekday (Sunday 1) of every trip."""
    trips = trips_table(spark, tables)
    seconds = seconds_of(trips, "trip_start_timestamp")
    return trips.select("unique_key", utc_month(seconds).alias("trip_start_month"),
                        utc_hour(seconds).alias("trip_start_hour"), utc_weekday(seconds).alias("trip_start_day"))


def trip_epoch_seconds_report(spark: SparkSession, tables: str) -> DataFrame:
    """Whole UTC epoch seconds of every trip's start."""
    trips = trips_table(spark, tables)
    return trips.select("unique_key", seconds_of(trips, "trip_start_timestamp").alias("trip_start_timestamp"))


def selection_chance_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every trip's repeatable selection chance."""
    trips = trips_table(spark, tables)
    return trips.select("unique_key", selection_chance(F.col("unique_key")).alias("selection_chance"))


def hash_sample_trips(spark: SparkSession, tables: str, rate: float = P.SAMPLE_RATE) -> DataFrame:
    """Trips whose selection chance is below the sample rate."""
    chances = selection_chance_report(spark, tables)
    return hash_sample(chances, "selection_chance", rate)


def hash_split_trips(spark: SparkSession, tables: str, rate: float = P.SAMPLE_RATE,
                     fraction: float = P.TRAIN_FRACTION) -> DataFrame:
    """Sampled trips labelled 'train' or 'eval' by the same chance."""
    trips = trips_table(spark, tables).select("unique_key")
    keyed = trips.withColumn("_u", selection_chance(F.col("unique_key")))
    return hash_split(keyed, "_u", rate, fraction).select("unique_key", "split")


def shuffle_examples(spark: SparkSession, tables: str, rate: float = P.SAMPLE_RATE,
                     fraction: float = P.TRAIN_FRACTION) -> DataFrame:
    """The train rows of the split, redistributed in random but repeatable order."""
    split = hash_split_trips(spark, tables, rate, fraction).where(F.col("split") == TRAIN)
    return shuffle_rows(split, ["unique_key"], salt=1)


def big_tip_label_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every trip's big-tip label."""
    trips = trips_table(spark, tables)
    return trips.select("unique_key", big_tip_label(F.col("tips"), F.col("fare")).alias("label"))


def fill_missing_categories(spark: SparkSession, tables: str) -> DataFrame:
    """The seven integer categories and two text categories with missing values filled."""
    base = P.trip_base_query(trips_table(spark, tables))
    integer_columns = [fill_missing(F.col(c), T.LongType()).alias(c) for c in P.CATEGORICAL_FEATURES]
    text_columns = [fill_missing(F.col(c), T.StringType()).alias(c) for c in P.STRING_FEATURES]
    return base.select(F.col(P.ROW_ID).alias("unique_key"), *integer_columns, *text_columns)


def identity_bucket_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Hour, weekday and month as model category ids (out of range gives 0)."""
    trips = trips_table(spark, tables)
    seconds = seconds_of(trips, "trip_start_timestamp")
    hour_n, day_n, month_n = P.CATEGORICAL_BUCKET_COUNTS
    return trips.select(
        "unique_key",
        identity_bucket(utc_hour(seconds), hour_n).alias("hour_id"),
        identity_bucket(utc_weekday(seconds), day_n).alias("day_id"),
        identity_bucket(utc_month(seconds), month_n).alias("month_id"),
    )


def big_tip_share_by_hour(spark: SparkSession, tables: str, rate: float = P.SAMPLE_RATE,
                          fraction: float = P.TRAIN_FRACTION) -> DataFrame:
    """Share of big-tip trips per split and UTC start hour of the sampled dataset.

    One scan, a filter on the key hash just above it, and one partial-then-final aggregation
    over at most 2 x 24 groups.
    """
    trips = trips_table(spark, tables)
    seconds = seconds_of(trips, "trip_start_timestamp")
    chance = selection_chance(F.col("unique_key"))
    rows = (trips.where(chance < F.lit(float(rate)))
            .select(split_by_chance(chance, rate, fraction).alias("split"),
                    utc_hour(seconds).alias("trip_start_hour"),
                    big_tip_label(F.col("tips"), F.col("fare")).alias("label")))
    return (rows.groupBy("split", "trip_start_hour")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("label").cast("long").alias("big_tips"))
            .withColumn("share", F.col("big_tips") / F.col("trips")))


def sample_rate_comparison(spark: SparkSession, tables: str,
                           rates: tuple[float, ...] = (P.SMALL_SAMPLE_RATE, P.SAMPLE_RATE),
                           fraction: float = P.TRAIN_FRACTION) -> DataFrame:
    """Rows per rate, split and label, and how many are also in the largest rate's train split.

    A split is a function of the key's chance alone, so membership in the large train split
    is ``chance <= large_rate * fraction``: no join is needed.  Each row is expanded once per
    rate whose sample holds it, so all rates come from one scan.
    """
    trips = trips_table(spark, tables)
    chance = selection_chance(F.col("unique_key"))
    large = max(rates)
    base = trips.select(chance.alias("_u"), big_tip_label(F.col("tips"), F.col("fare")).alias("label"))
    base = base.where(F.col("_u") < F.lit(float(large)))
    rate_structs = [F.when(F.col("_u") < F.lit(float(r)),
                           F.struct(F.lit(float(r)).alias("rate"),
                                    split_by_chance("_u", r, fraction).alias("split")))
                    for r in rates]
    exploded = base.select("label", "_u", F.explode(F.filter(F.array(*rate_structs), lambda s: s.isNotNull())).alias("s"))
    large_train = (F.col("_u") <= F.lit(float(large) * fraction)).cast("long")
    return (exploded.groupBy(F.col("s.rate").alias("rate"), F.col("s.split").alias("split"), "label")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(large_train).cast("long").alias("in_large_train")))


# Reference SQL (DuckDB) for the big-tip share per split and start hour.
BIG_TIP_SHARE_BY_HOUR_SQL = """
WITH t AS (
  SELECT CAST(('0x' || substr(md5(unique_key), 1, 13)) AS BIGINT) / 4503599627370496.0 AS u,
         CAST(floor(epoch(trip_start_timestamp)) AS BIGINT) % 86400 // 3600 AS trip_start_hour,
         CAST(coalesce(tips, 0) AS FLOAT) AS t32, CAST(coalesce(fare, 0) AS FLOAT) AS f32
  FROM taxi_trips
)
SELECT CASE WHEN u > 0.1 * 0.75 THEN 'eval' ELSE 'train' END AS split,
       trip_start_hour,
       count(*) AS trips,
       CAST(sum(CASE WHEN isnan(t32) OR isnan(f32) THEN 0
                     WHEN t32 > f32 * CAST(0.2 AS FLOAT) THEN 1 ELSE 0 END) AS BIGINT) AS big_tips,
       CAST(sum(CASE WHEN isnan(t32) OR isnan(f32) THEN 0
                     WHEN t32 > f32 * CAST(0.2 AS FLOAT) THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS share
FROM t WHERE u < 0.1
GROUP BY 1, 2
"""


# Reference SQL (DuckDB) pieces: the MD5 selection chance, the float32 big-tip label and the
# UTC calendar parts of the start time.
CHANCE_SQL = "CAST(CAST(('0x' || substr(md5(unique_key), 1, 13)) AS BIGINT) AS DOUBLE) / CAST(4503599627370496 AS DOUBLE)"
LABEL_SQL = """CASE WHEN isnan(CAST(coalesce(tips, 0) AS FLOAT)) OR isnan(CAST(coalesce(fare, 0) AS FLOAT)) THEN 0
       WHEN CAST(coalesce(tips, 0) AS FLOAT) > CAST(coalesce(fare, 0) AS FLOAT) * CAST(0.2 AS FLOAT) THEN 1
       ELSE 0 END"""
SECONDS_SQL = "CAST(floor(epoch_us(trip_start_timestamp) / 1000000) AS BIGINT)"
MONTH_SQL = "CAST(month(make_timestamp(epoch_us(trip_start_timestamp))) AS BIGINT)"
HOUR_SQL = "CAST(hour(make_timestamp(epoch_us(trip_start_timestamp))) AS BIGINT)"
WEEKDAY_SQL = "CAST(dayofweek(make_timestamp(epoch_us(trip_start_timestamp))) + 1 AS BIGINT)"

# Reference SQL (DuckDB): every trip through the base feature query.
TRIP_BASE_QUERY_SQL = f"""
SELECT unique_key AS row_id, pickup_community_area, fare, {MONTH_SQL} AS trip_start_month,
       {HOUR_SQL} AS trip_start_hour, {WEEKDAY_SQL} AS trip_start_day, {SECONDS_SQL} AS trip_start_timestamp,
       pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, trip_miles,
       pickup_census_tract, dropoff_census_tract, payment_type, company, trip_seconds,
       dropoff_community_area, tips
FROM taxi_trips
"""

TRIP_DATE_PARTS_SQL = f"""
SELECT unique_key, {MONTH_SQL} AS trip_start_month, {HOUR_SQL} AS trip_start_hour, {WEEKDAY_SQL} AS trip_start_day
FROM taxi_trips
"""

TRIP_EPOCH_SECONDS_SQL = f"SELECT unique_key, {SECONDS_SQL} AS trip_start_timestamp FROM taxi_trips"

SELECTION_CHANCE_SQL = f"SELECT unique_key, {CHANCE_SQL} AS selection_chance FROM taxi_trips"

HASH_SAMPLE_TRIPS_SQL = f"""
SELECT unique_key, selection_chance FROM ({SELECTION_CHANCE_SQL}) WHERE selection_chance < 0.1
"""

HASH_SPLIT_TRIPS_SQL = f"""
SELECT unique_key, CASE WHEN selection_chance > 0.1 * 0.75 THEN 'eval' ELSE 'train' END AS split
FROM ({SELECTION_CHANCE_SQL}) WHERE selection_chance < 0.1
"""

SHUFFLE_EXAMPLES_SQL = f"SELECT * FROM ({HASH_SPLIT_TRIPS_SQL}) WHERE split = 'train'"

BIG_TIP_LABEL_SQL = f"SELECT unique_key, {LABEL_SQL} AS label FROM taxi_trips"

FILL_MISSING_CATEGORIES_SQL = f"""
SELECT unique_key, {HOUR_SQL} AS trip_start_hour, {WEEKDAY_SQL} AS trip_start_day, {MONTH_SQL} AS trip_start_month,
       coalesce(pickup_census_tract, 0) AS pickup_census_tract, coalesce(dropoff_census_tract, 0) AS dropoff_census_tract,
       coalesce(pickup_community_area, 0) AS pickup_community_area,
       coalesce(dropoff_community_area, 0) AS dropoff_community_area,
       coalesce(payment_type, '') AS payment_type, coalesce(company, '') AS company
FROM taxi_trips
"""

IDENTITY_BUCKET_IDS_SQL = f"""
SELECT unique_key,
       CASE WHEN {HOUR_SQL} BETWEEN 0 AND 23 THEN {HOUR_SQL} ELSE 0 END AS hour_id,
       CASE WHEN {WEEKDAY_SQL} BETWEEN 0 AND 30 THEN {WEEKDAY_SQL} ELSE 0 END AS day_id,
       CASE WHEN {MONTH_SQL} BETWEEN 0 AND 11 THEN {MONTH_SQL} ELSE 0 END AS month_id
FROM taxi_trips
"""

SAMPLE_RATE_COMPARISON_SQL = f"""
WITH t AS (SELECT {CHANCE_SQL} AS u, {LABEL_SQL} AS label FROM taxi_trips),
r AS (SELECT * FROM (VALUES (0.0001::DOUBLE), (0.1::DOUBLE)) v(rate))
SELECT rate, CASE WHEN u > rate * 0.75 THEN 'eval' ELSE 'train' END AS split, label,
       count(*) AS rows,
       CAST(sum(CASE WHEN u < 0.1 AND u <= 0.1 * 0.75 THEN 1 ELSE 0 END) AS BIGINT) AS in_large_train
FROM t JOIN r ON t.u < r.rate
GROUP BY 1, 2, 3
"""
