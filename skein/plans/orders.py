"""Example sets of orders with list-valued features: a user's own query through the dataset job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.plans.example_sets import ExampleSets, build_example_sets
from skein.session import run_once
from skein.sources.stores import read_store
from skein.sources.tables import query_source, read_table, table_version

TABLES = ["orders", "lineitem"]
LIST_FEATURES = ["part_keys", "quantities", "return_flags"]

# One row per order; the parts, quantities and return flags of its lines are sorted lists.
ORDER_FEATURES_QUERY = """
WITH lines AS (
  SELECT l_orderkey,
         sort_array(collect_list(l_partkey)) AS part_keys,
         sort_array(collect_list(l_quantity)) AS quantities,
         sort_array(collect_list(l_returnflag)) AS return_flags
  FROM lineitem GROUP BY l_orderkey
)
SELECT CAST(o_orderkey AS STRING) AS row_id, o_orderpriority, o_totalprice,
       coalesce(part_keys, array()) AS part_keys,
       coalesce(quantities, array()) AS quantities,
       coalesce(return_flags, array()) AS return_flags
FROM orders LEFT JOIN lines ON o_orderkey = l_orderkey
"""


def order_sets(spark: SparkSession, tables: str, rate: float = 0.1, fraction: float = 0.75) -> ExampleSets:
    """The example sets of these tables, built again when an order or a line changes."""
    def build(folder: str) -> None:
        rows = query_source(spark, ORDER_FEATURES_QUERY, {name: read_table(spark, tables, name) for name in TABLES})
        build_example_sets(rows, folder, rate, fraction)

    return ExampleSets(run_once(spark, "order-examples", (tables, table_version(spark, tables, TABLES), rate, fraction), build))


def order_dataset_job(spark: SparkSession, tables: str) -> DataFrame:
    """The order examples read back from their split folders, with their split."""
    return read_store(spark, order_sets(spark, tables).examples).select(
        "split", "o_orderpriority", "o_totalprice", *LIST_FEATURES)


def list_feature_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Per split and list feature, how many values the orders hold and what these values are."""
    saved = read_store(spark, order_sets(spark, tables).statistics)
    return saved.where(saved.feature.isin(LIST_FEATURES)).select(
        "split", "feature", "num_rows", "min_values", "max_values", "avg_values", "total_values", "length_edges",
        "mean", "std_dev", "min", "max", "unique", "avg_length")


# Reference SQL (DuckDB): the order examples and the statistics of their lists.
ORDER_DATASET_JOB_SQL = """
WITH lines AS (
  SELECT l_orderkey,
         list(l_partkey ORDER BY l_partkey) FILTER (l_partkey IS NOT NULL) AS part_keys,
         list(CAST(l_quantity AS FLOAT) ORDER BY l_quantity) FILTER (l_quantity IS NOT NULL) AS quantities,
         list(l_returnflag ORDER BY l_returnflag) FILTER (l_returnflag IS NOT NULL) AS return_flags
  FROM lineitem GROUP BY l_orderkey
), chances AS (
  SELECT *, CAST(CAST('0x' || substr(md5(CAST(o_orderkey AS VARCHAR)), 1, 13) AS BIGINT) AS DOUBLE) / 4503599627370496 AS u FROM orders
)
SELECT CASE WHEN u > 0.1 * 0.75 THEN 'eval' ELSE 'train' END AS split, o_orderpriority,
       CAST(o_totalprice AS FLOAT) AS o_totalprice, coalesce(part_keys, []) AS part_keys,
       coalesce(quantities, []) AS quantities, coalesce(return_flags, []) AS return_flags
FROM chances LEFT JOIN lines ON o_orderkey = l_orderkey WHERE u < 0.1
"""


def _list_statistics_sql(feature: str) -> str:
    edges = ", ".join(f"quantile_disc(n, {k / 10})" for k in range(1, 10))
    text = feature == "return_flags"
    values = f"SELECT split, unnest({feature}) AS v FROM d"
    described = ("NULL::DOUBLE AS mean, NULL::DOUBLE AS std_dev, NULL::DOUBLE AS min, NULL::DOUBLE AS max, "
                 "count(DISTINCT v) AS unique_values, avg(strlen(v)) AS avg_length" if text else
                 "avg(v) AS mean, stddev_pop(v) AS std_dev, min(v)::DOUBLE AS min, max(v)::DOUBLE AS max, "
                 "NULL::BIGINT AS unique_values, NULL::DOUBLE AS avg_length")
    return f"""
SELECT l.*, v.mean, v.std_dev, v.min, v.max, {"coalesce(v.unique_values, 0)" if text else "v.unique_values"}, v.avg_length
FROM (SELECT split, '{feature}' AS feature, count(*) AS num_rows, min(n) AS min_values, max(n) AS max_values,
             avg(n) AS avg_values, CAST(sum(n) AS BIGINT) AS total_values, [min(n), {edges}, max(n)] AS length_edges
      FROM (SELECT split, len({feature}) AS n FROM d) GROUP BY split) l
LEFT JOIN (SELECT split, {described} FROM ({values}) {"" if text else "WHERE NOT isnan(v::DOUBLE)"} GROUP BY split) v USING (split)"""


LIST_FEATURE_STATISTICS_SQL = f"WITH d AS ({ORDER_DATASET_JOB_SQL})" + "\nUNION ALL".join(map(_list_statistics_sql, LIST_FEATURES))
