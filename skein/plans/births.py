"""The births CSV workflow: valid records, year-range splits, decoded text lines per split.

A record is valid when weight, mother's age, plurality, gestation weeks and month are all
positive (a NULL fails).  Splits are year ranges: train 1980-2004, eval 2005-2007 and test
2008.  The CSV job writes, per split, headerless lines of six fields the way Python prints
them, with the mother's race decoded to a name.  One scan assigns every split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.text import csv_line, decode_codes, with_python_text
from skein.operators.columns import all_positive, filter_valid_rows
from skein.operators.profile import equal_width_histogram
from skein.operators.rows import map_rows, route_rows
from skein.operators.sampling import BIRTH_YEAR_SPLITS, EVAL, TEST, TRAIN, limit_per_group, range_split, year_range
from skein.session import new_run_dir
from skein.sources.csv import read_lines, write_lines
from skein.sources.tables import read_table

BIRTHS = "natality"
MODEL_COLUMNS = ["weight_pounds", "is_male", "mother_age", "mother_race", "plurality", "gestation_weeks"]
POSITIVE_COLUMNS = ["weight_pounds", "mother_age", "plurality", "gestation_weeks", "month"]
SPLITS = (TRAIN, EVAL, TEST)
LINES_PER_SPLIT = 100
CSV_SCHEMA = T.StructType([
    T.StructField("weight_pounds", T.DoubleType()),
    T.StructField("is_male", T.BooleanType()),
    T.StructField("mother_age", T.LongType()),
    T.StructField("mother_race", T.StringType()),
    T.StructField("plurality", T.LongType()),
    T.StructField("gestation_weeks", T.LongType()),
])


def births_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, BIRTHS)


def with_birth_line(records: DataFrame, line: str = "line") -> DataFrame:
    """Add the CSV line of each record: weight, sex, mother's age, race name, plurality, gestation."""
    texts = with_python_text(records, {
        "_w": ("weight_pounds", "float"), "_m": ("is_male", "bool"), "_a": ("mother_age", "int"),
        "_p": ("plurality", "int"), "_g": ("gestation_weeks", "int")})
    fields = [F.col("_w"), F.col("_m"), F.col("_a"), decode_codes(F.col("mother_race")), F.col("_p"), F.col("_g")]
    return texts.withColumn(line, csv_line(fields)).drop("_w", "_m", "_a", "_p", "_g")


def valid_split_records(births: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Valid records of the named splits with their ``split``; an unknown split name is an error."""
    ranges = {name: year_range(name) for name in splits}
    valid = births.where(all_positive(POSITIVE_COLUMNS))
    return range_split(valid, "year", ranges)


def csv_lines(births: DataFrame, splits: Sequence[str] = SPLITS, limit: int | None = LINES_PER_SPLIT) -> DataFrame:
    """``(split, line)`` of valid records; at most ``limit`` per split (lowest record ids)."""
    records = valid_split_records(births, splits)
    if limit is not None:
        records = limit_per_group(records, "split", [F.col("record_id"), F.col("year")], limit)
    return with_birth_line(records).select("split", "line")


def run_csv_job(spark: SparkSession, births: DataFrame, folder: str, splits: Sequence[str] = SPLITS,
                limit: int | None = LINES_PER_SPLIT) -> str:
    """Write one headerless CSV folder per split and return the folder."""
    write_lines(csv_lines(births, splits, limit), folder)
    return folder


def births_csv_job(spark: SparkSession, tables: str) -> DataFrame:
    """At most 100 CSV lines per split, written per split and read back."""
    folder = run_csv_job(spark, births_table(spark, tables), new_run_dir(spark, "births-csv"))
    return read_lines(spark, folder).select("split", "line")


def births_csv_export_full(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid record's CSV line per split, written per split and read back."""
    folder = run_csv_job(spark, births_table(spark, tables), new_run_dir(spark, "births-csv-full"), limit=None)
    return read_lines(spark, folder).select("split", "line")


def filter_valid_births(spark: SparkSession, tables: str, low: int = 1980, high: int = 2004) -> DataFrame:
    """Valid records of a year range, with record id, year, month and the modelling columns."""
    kept = filter_valid_rows(births_table(spark, tables), "year", low, high, POSITIVE_COLUMNS)
    return kept.select("record_id", "year", "month", *MODEL_COLUMNS)


def year_range_split_births(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of the split years with its split (no validity filter)."""
    return range_split(births_table(spark, tables), "year", BIRTH_YEAR_SPLITS).select("record_id", "year", "split")


def decode_mother_race(spark: SparkSession, tables: str) -> DataFrame:
    """Every record's mother's race as a name."""
    births = births_table(spark, tables)
    return births.select("record_id", decode_codes(F.col("mother_race")).alias("mother_race_name"))


def stringify_births(spark: SparkSession, tables: str) -> DataFrame:
    """The six modelling fields of every record as the CSV job prints them (race as its code)."""
    births = births_table(spark, tables)
    kinds = {"weight_pounds": "float", "is_male": "bool", "mother_age": "int", "mother_race": "int",
             "plurality": "int", "gestation_weeks": "int"}
    texts = with_python_text(births.select("record_id", *kinds), {f"_{c}": (c, k) for c, k in kinds.items()})
    return texts.select("record_id", *[F.col(f"_{c}").alias(c) for c in kinds])


def births_exploration_sample(spark: SparkSession, tables: str, rows: int = 100) -> DataFrame:
    """Up to 100 valid 1980-2004 records with the six modelling columns, unchanged."""
    kept = filter_valid_rows(births_table(spark, tables), "year", 1980, 2004, POSITIVE_COLUMNS)
    return kept.select(*MODEL_COLUMNS).limit(rows)


def gestation_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Ten equal-width bins of gestation weeks over valid 1980-2004 records."""
    kept = filter_valid_rows(births_table(spark, tables), "year", 1980, 2004, POSITIVE_COLUMNS)
    return equal_width_histogram(kept, ["gestation_weeks"], 10).drop("feature")


def custom_row_function(spark: SparkSession, tables: str) -> DataFrame:
    """A user row function over births: derive columns and route each record to an output.

    The example function converts the weight to kilograms and flags preterm births; the
    router sends single births and multiple births to different outputs.
    """
    births = births_table(spark, tables)

    def derive(df: DataFrame) -> dict[str, F.Column]:
        return {
            "weight_kg": F.col("weight_pounds") * F.lit(0.45359237),
            "preterm": F.col("gestation_weeks") < 37,
        }

    def router(df: DataFrame) -> F.Column:
        return F.when(F.col("plurality") > 1, F.lit("multiple")).otherwise(F.lit("single"))

    mapped = map_rows(births, derive, keep=["record_id", "plurality", "gestation_weeks"])
    routed = route_rows(mapped, router, ["single", "multiple"])
    return routed.select("record_id", "route", "weight_kg", "preterm")


# Reference SQL (DuckDB) for the births queries.
_VALID_SQL = ("weight_pounds > 0 AND mother_age > 0 AND plurality > 0 AND gestation_weeks > 0 AND month > 0")

FILTER_VALID_BIRTHS_SQL = f"""
SELECT record_id, year, month, weight_pounds, is_male, mother_age, mother_race, plurality, gestation_weeks
FROM natality WHERE year BETWEEN 1980 AND 2004 AND {_VALID_SQL}
"""

YEAR_RANGE_SPLIT_BIRTHS_SQL = """
SELECT record_id, year, CASE WHEN year BETWEEN 1980 AND 2004 THEN 'train'
                             WHEN year BETWEEN 2005 AND 2007 THEN 'eval' ELSE 'test' END AS split
FROM natality WHERE year BETWEEN 1980 AND 2008
"""

DECODE_MOTHER_RACE_SQL = """
SELECT record_id, CASE mother_race WHEN 1 THEN 'White' WHEN 2 THEN 'Black' WHEN 3 THEN 'American Indian'
       WHEN 4 THEN 'Chinese' WHEN 5 THEN 'Japanese' WHEN 6 THEN 'Hawaiian' WHEN 7 THEN 'Filipino'
       WHEN 18 THEN 'Asian Indian' WHEN 28 THEN 'Korean' WHEN 39 THEN 'Samaon' WHEN 48 THEN 'Vietnamese'
       ELSE 'Unknown' END AS mother_race_name
FROM natality
"""

GESTATION_HISTOGRAM_SQL = f"""
WITH v AS (SELECT CAST(gestation_weeks AS DOUBLE) AS v FROM natality WHERE year BETWEEN 1980 AND 2004 AND {_VALID_SQL}),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
grid AS (SELECT lo, hi, CAST(i AS BIGINT) AS bucket FROM b, range(1, 11) r(i) WHERE (hi > lo OR i = 1) AND lo IS NOT NULL),
counts AS (SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / 10.0)) + 1, 10) END AS BIGINT)
                  AS bucket, count(*) AS n FROM v, b GROUP BY 1)
SELECT g.bucket, lo + (g.bucket - 1) * ((hi - lo) / 10.0) AS low,
       CASE WHEN hi = lo THEN hi ELSE lo + g.bucket * ((hi - lo) / 10.0) END AS high,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON g.bucket = c.bucket
"""

CUSTOM_ROW_FUNCTION_SQL = """
SELECT record_id, CASE WHEN plurality > 1 THEN 'multiple' ELSE 'single' END AS route,
       weight_pounds * 0.45359237 AS weight_kg, gestation_weeks < 37 AS preterm
FROM natality
"""
