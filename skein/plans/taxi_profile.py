"""Profiles of the raw trips (through the base feature query) and of list features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import profile as prof
from skein.plans import taxi_preset as P
from skein.plans.taxi_dataset import trips_table
from skein.sources.tables import read_table


def _base(spark: SparkSession, tables: str) -> DataFrame:
    return P.trip_base_query(trips_table(spark, tables))


def profile_presence(spark: SparkSession, tables: str) -> DataFrame:
    """Per base-query feature: type, rows, present and missing counts."""
    return prof.presence(_base(spark, tables), P.FEATURES, string_type="STRING")


def profile_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, population std, zeros, NaNs, min, exact lower median and max per numeric feature."""
    profile = prof.numeric_profile(_base(spark, tables), P.NUMERIC_FEATURES, exact=True)
    return profile.select("feature", "mean", "std_dev", "num_zeros", "num_nan", "min", "median", "max")


def approx_numeric_median(spark: SparkSession, tables: str) -> DataFrame:
    """Exact count and mean with a sketched median (1% rank error or better) per numeric feature."""
    base = _base(spark, tables)
    summary = prof.numeric_summary(base, P.NUMERIC_FEATURES).select("feature", "num_values", "mean")
    median = prof.medians(base, P.NUMERIC_FEATURES, exact=False, accuracy=1000)
    return summary.join(median, on="feature", how="left")


def equal_width_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Ten equal-width bins per numeric feature."""
    return prof.equal_width_histogram(_base(spark, tables), P.NUMERIC_FEATURES, buckets=10)


def quantile_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Minimum, exact lower deciles and maximum per numeric feature."""
    return prof.quantile_histogram(_base(spark, tables), P.NUMERIC_FEATURES, buckets=10, exact=True)


def approx_quantile_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Exact minimum and maximum with sketched deciles per numeric feature."""
    return prof.quantile_histogram(_base(spark, tables), P.NUMERIC_FEATURES, buckets=10, exact=False,
                                   accuracy=1000)


def profile_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct values and mean UTF-8 length per text feature."""
    counts = prof.string_value_counts(trips_table(spark, tables), P.STRING_FEATURES)
    return prof.string_summary(counts)


def top_values(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most frequent values of each text feature."""
    counts = prof.string_value_counts(trips_table(spark, tables), P.STRING_FEATURES)
    return prof.top_values(counts, 20)


def profile_valency(spark: SparkSession, tables: str) -> DataFrame:
    """List lengths of the embedding feature."""
    embeddings = read_table(spark, tables, "embeddings")
    return prof.valency(embeddings, ["embedding"])


# Reference SQL (DuckDB) for the profiles, one SELECT per feature joined by UNION ALL.
def _base_sql() -> str:
    from skein.plans.taxi_dataset import TRIP_BASE_QUERY_SQL

    return f"WITH b AS ({TRIP_BASE_QUERY_SQL})\n"


_TYPES = {c: ("STRING" if c in P.STRING_FEATURES else
              "INT" if c in ("pickup_community_area", "trip_start_month", "trip_start_hour", "trip_start_day",
                             "trip_start_timestamp", "pickup_census_tract", "dropoff_census_tract", "trip_seconds",
                             "dropoff_community_area") else "FLOAT")
          for c in P.FEATURES}


def _values_sql(c: str) -> str:
    return f"(SELECT CAST({c} AS DOUBLE) AS v FROM b WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"


def _lower_quantile_sql(c: str, k: int, n: int) -> str:
    return (f"(SELECT min(v) FROM (SELECT v, count(*) OVER (ORDER BY v) AS cum, count(*) OVER () AS n "
            f"FROM {_values_sql(c)}) WHERE cum * {n} >= {k} * n)")


PROFILE_PRESENCE_SQL = _base_sql() + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, '{_TYPES[c]}' AS type, count(*) AS num_rows, count({c}) AS num_present, "
    f"count(*) - count({c}) AS num_missing FROM b" for c in P.FEATURES)

PROFILE_NUMERIC_SQL = _base_sql() + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg(v) AS mean, stddev_pop(v) AS std_dev, "
    f"count(*) FILTER (WHERE x = 0) AS num_zeros, count(*) FILTER (WHERE isnan(x)) AS num_nan, min(v) AS min, "
    f"{_lower_quantile_sql(c, 1, 2)} AS median, max(v) AS max "
    f"FROM (SELECT CAST({c} AS DOUBLE) AS x, CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS v "
    f"FROM b)" for c in P.NUMERIC_FEATURES)

EQUAL_WIDTH_HISTOGRAM_SQL = _base_sql() + ", vals AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, v FROM {_values_sql(c)}" for c in P.NUMERIC_FEATURES) + """),
bounds AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM vals GROUP BY feature),
grid AS (SELECT feature, lo, hi, CAST(i AS BIGINT) AS bucket FROM bounds, range(1, 11) r(i) WHERE hi > lo OR i = 1),
counts AS (SELECT vals.feature,
                  CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / 10.0)) + 1, 10) END AS BIGINT)
                  AS bucket, count(*) AS n
           FROM vals JOIN bounds USING (feature) GROUP BY 1, 2)
SELECT g.feature, g.bucket, lo + (g.bucket - 1) * ((hi - lo) / 10.0) AS low,
       CASE WHEN hi = lo THEN hi ELSE lo + g.bucket * ((hi - lo) / 10.0) END AS high,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON g.feature = c.feature AND g.bucket = c.bucket
"""

QUANTILE_HISTOGRAM_SQL = _base_sql() + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS feature, CAST({k} AS BIGINT) AS edge, {_lower_quantile_sql(c, k, 10)} AS value "
     f"WHERE EXISTS (SELECT 1 FROM {_values_sql(c)})"
     for c in P.NUMERIC_FEATURES for k in range(1, 10)]
    + [f"SELECT '{c}' AS feature, CAST(0 AS BIGINT) AS edge, min(v) AS value FROM {_values_sql(c)} HAVING count(*) > 0"
       for c in P.NUMERIC_FEATURES]
    + [f"SELECT '{c}' AS feature, CAST(10 AS BIGINT) AS edge, max(v) AS value FROM {_values_sql(c)} HAVING count(*) > 0"
       for c in P.NUMERIC_FEATURES])

PROFILE_STRINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(DISTINCT {c}) AS unique, avg(strlen({c})) AS avg_length "
    f"FROM taxi_trips WHERE {c} IS NOT NULL" for c in P.STRING_FEATURES)

TOP_VALUES_SQL = "WITH counts AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c} AS value, count(*) AS count FROM taxi_trips WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in P.STRING_FEATURES) + """)
SELECT feature, rank, value, count FROM (
  SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY count DESC, value DESC) AS BIGINT) AS rank,
         value, count FROM counts)
WHERE rank <= 20
"""

PROFILE_VALENCY_SQL = """
SELECT 'embedding' AS feature, count(embedding) AS num_present, count(*) - count(embedding) AS num_missing,
       CAST(min(len(embedding)) AS BIGINT) AS min_values, CAST(max(len(embedding)) AS BIGINT) AS max_values,
       avg(len(embedding)) AS avg_values, CAST(sum(len(embedding)) AS BIGINT) AS total_values
FROM embeddings
"""
