"""Small sources and row hooks: SQL over views, type probes, quoted CSV, routed outputs, batches."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from skein.operators.rows import map_batches, route_rows, split_routes
from skein.sources.csv import csv_text_column
from skein.sources.tables import query_source, register_tables, schema_probe


def test_sql_over_registered_tables(spark, small):
    register_tables(spark, small, ["natality"])
    assert schema_probe(spark, "SELECT year, weight_pounds FROM natality") == [("year", "bigint"),
                                                                                ("weight_pounds", "double")]
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    out = query_source(spark, "SELECT v FROM pairs WHERE k > 1", {"pairs": df}).collect()
    assert [r[0] for r in out] == ["b"]


def test_quoted_csv_text(spark):
    df = spark.createDataFrame([("a,b", 1), (None, 2)], "s string, n long")
    assert [r[0] for r in csv_text_column(df, ["s", "n"]).collect()] == ['"a,b",1', ",2"]


def test_routes_and_unknown_route(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "n long")
    routed = route_rows(df, lambda d: F.when(F.col("n") % 2 == 0, F.lit("even")).otherwise(F.lit("odd")),
                        ["even", "odd"])
    parts = split_routes(routed, ["even", "odd"])
    assert sorted(r[0] for r in parts["odd"].collect()) == [1, 3]
    bad = route_rows(df, lambda d: F.lit("other"), ["even", "odd"])
    with pytest.raises(Exception, match="unknown output"):
        bad.collect()


def test_map_batches(spark):
    df = spark.range(10).select(F.col("id").cast("double").alias("x"))

    def double(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pc.multiply(batch.column(0), 2.0)], names=["y"])

    assert sorted(r[0] for r in map_batches(df, double, "y double").collect()) == [2.0 * i for i in range(10)]
