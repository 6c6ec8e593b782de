"""Trips by day: statistics that months are added up from, and the tipping history of companies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.dates import seconds_of
from skein.functions.values import big_tip_label
from skein.operators.mergeable import merged_statistics, save_daily
from skein.plans import taxi_preset as P
from skein.session import new_run_dir, run_once
from skein.sources.stores import read_store, write_table
from skein.sources.tables import read_table, table_version

HISTORY_DAYS = 28


def day_number(seconds: Column) -> Column:
    """Days since 1970-01-01 UTC."""
    return F.floor(seconds / 86400).cast("int")


def save_trip_days(trips: DataFrame, folder: str, days: Sequence[date] | None = None) -> None:
    """Save the statistics of each day of trips; with ``days``, of these days only.

    When late trips have arrived, name their days: only these days' files are replaced.
    """
    rows = P.trip_base_query(trips).withColumn("day", F.date_from_unix_date(day_number(F.col("trip_start_timestamp"))))
    save_daily(rows if days is None else rows.where(F.col("day").isin(list(days))), P.FEATURES, "day", folder)


def monthly_statistics(daily: DataFrame) -> DataFrame:
    """Each month's statistics per feature, from saved days alone."""
    months = daily.withColumn("month", F.trunc("day", "month")).drop("day")
    return merged_statistics(months, "month").select(
        "month", "feature", "num_rows", "num_present", "mean", "std_dev", "min", "max", "median", "unique")


def monthly_statistics_job(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics of every feature per month of trips, added up from the saved days."""
    folder = run_once(spark, "trip-days", (tables, table_version(spark, tables, [P.TRIPS])),
                      lambda f: save_trip_days(read_table(spark, tables, P.TRIPS), f"{f}/daily"))
    return monthly_statistics(read_store(spark, f"{folder}/daily"))


def company_history(trips: DataFrame, wanted: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Trips and their big-tip share over the ``days`` days before each wanted (company, day).

    Trips are first counted per company and day, so a company with very many trips costs one row a day.
    """
    counts = trips.groupBy("company", "day").agg(F.count("*").alias("trips"), F.sum("label").alias("big_tips"))
    asked = wanted.select("company", "day").distinct().select("company", "day", F.lit(0).alias("trips"), F.lit(0).alias("big_tips"))
    daily = counts.unionByName(asked).where("company is not null").groupBy("company", "day").agg(
        F.sum("trips").alias("trips"), F.sum("big_tips").alias("big_tips"))
    before = Window.partitionBy("company").orderBy("day").rangeBetween(-days, -1)
    total = F.coalesce(F.sum("trips").over(before), F.lit(0))
    return daily.select("company", "day", total.alias("history_trips"),
                        F.try_divide(F.sum("big_tips").over(before), total).alias("big_tip_share"))


def tip_history_job(spark: SparkSession, tables: str) -> DataFrame:
    """Recent tipping of each trip's and each request's company, as features saved for training and for scoring."""
    trips, requests = read_table(spark, tables, P.TRIPS), read_table(spark, tables, P.REQUESTS)
    start = seconds_of(trips, "trip_start_timestamp")
    trips = trips.select("unique_key", "company", day_number(start).alias("day"), big_tip_label(F.col("tips"), F.col("fare")).alias("label"))
    trips = trips.dropDuplicates(["unique_key"])
    asked = trips.select(F.lit("trip").alias("source"), F.col("unique_key").alias("id"), "company", "day").unionByName(
        requests.dropDuplicates(["request_id"]).select(
            F.lit("request").alias("source"), F.col("request_id").cast("string").alias("id"), "company",
            day_number(F.col("trip_start_timestamp")).alias("day")))
    features = asked.join(company_history(trips, asked), ["company", "day"], "left").select(
        "source", "id", F.coalesce("history_trips", F.lit(0)).cast("long").alias("history_trips"), "big_tip_share")
    folder = new_run_dir(spark, "tip-history")
    write_table(features, folder, partition_by=["source"])
    return read_store(spark, folder).select("source", "id", "history_trips", "big_tip_share")


# Reference SQL (DuckDB): each company's earlier trips, compared row by row.
TIP_HISTORY_JOB_SQL = """
WITH t AS (
  SELECT unique_key, any_value(company) AS company, any_value(CAST(floor(epoch_us(trip_start_timestamp) / 86400000000) AS BIGINT)) AS day,
         any_value(CASE WHEN isnan(CAST(coalesce(tips, 0) AS FLOAT)) OR isnan(CAST(coalesce(fare, 0) AS FLOAT)) THEN 0
                   WHEN CAST(coalesce(tips, 0) AS FLOAT) > CAST(coalesce(fare, 0) AS FLOAT) * CAST(0.2 AS FLOAT) THEN 1 ELSE 0 END) AS label
  FROM taxi_trips GROUP BY unique_key
), asked AS (
  SELECT 'trip' AS source, unique_key AS id, company, day FROM t
  UNION ALL
  SELECT 'request', CAST(request_id AS VARCHAR), any_value(company), any_value(CAST(floor(trip_start_timestamp / 86400) AS BIGINT))
  FROM trip_requests GROUP BY request_id
)
SELECT a.source, a.id, count(t.unique_key) AS history_trips, avg(t.label) AS big_tip_share
FROM asked a LEFT JOIN t ON t.company = a.company AND t.day BETWEEN a.day - 28 AND a.day - 1
GROUP BY a.source, a.id
"""
