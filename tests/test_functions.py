"""Scalar functions, sampling and column operators on small rows built here, odd rows included."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.dates import epoch_seconds, seconds_of, utc_hour, utc_month, utc_weekday
from skein.functions.hashing import selection_chance
from skein.functions.text import csv_line, decode_codes, python_float_str, python_str
from skein.functions.values import big_tip_label, fill_missing, identity_bucket
from skein.operators.columns import drop_columns, filter_valid_rows, to_examples
from skein.operators.sampling import BIRTH_YEAR_SPLITS, hash_split, range_split, year_range


def test_hash_split_cut_points(spark):
    df = spark.createDataFrame([(0.375,), (0.4,), (0.5,), (None,)], "u double")
    got = {r["u"]: r["split"] for r in hash_split(df, "u", 0.5, 0.75).collect()}
    assert got == {0.375: "train", 0.4: "eval"}


def test_selection_chance_is_md5_prefix(spark):
    import hashlib

    keys = ["a", "A", "a ", "trip-1", "é"]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k string")
    got = {r["k"]: r["u"] for r in df.select("k", selection_chance(F.col("k")).alias("u")).collect()}
    for k in keys:
        expected = int(hashlib.md5(k.encode("utf-8")).hexdigest()[:13], 16) / 2**52
        assert got[k] == expected
        assert 0 <= got[k] < 1
    assert got[None] is None


def test_year_ranges(spark):
    years = [1979, 1980, 2004, 2005, 2007, 2008, 2009]
    df = spark.createDataFrame([(y,) for y in years], "year long")
    got = {r["year"]: r["split"] for r in range_split(df, "year").collect()}
    assert got == {1980: "train", 2004: "train", 2005: "eval", 2007: "eval", 2008: "test"}
    with pytest.raises(ValueError):
        year_range("validation", BIRTH_YEAR_SPLITS)


def test_to_examples_rejects_unsupported_types(spark):
    booleans = spark.createDataFrame([(True,)], "b boolean")
    with pytest.raises(TypeError):
        to_examples(booleans)
    stamps = spark.sql("SELECT current_timestamp() AS t")
    with pytest.raises(TypeError):
        to_examples(stamps)
    ok = to_examples(spark.createDataFrame([(1, 1.5, "x", [1.0])], "a int, b double, c string, d array<double>"))
    assert [f.dataType for f in ok.schema.fields] == [T.LongType(), T.FloatType(), T.StringType(),
                                                      T.ArrayType(T.FloatType(), True)]


def test_drop_columns_checks_names(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    assert drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(KeyError):
        drop_columns(df, ["missing"])


def test_fill_missing(spark):
    df = spark.createDataFrame([(None, None, [], [7])], "a long, s string, e array<long>, one array<long>")
    row = df.select(fill_missing(F.col("a"), T.LongType()).alias("a"), fill_missing(F.col("s"), T.StringType()).alias("s"),
                    fill_missing(F.col("e"), df.schema["e"].dataType).alias("e"),
                    fill_missing(F.col("one"), df.schema["one"].dataType).alias("one")).collect()[0]
    assert tuple(row) == (0, "", 0, 7)


@pytest.mark.parametrize("fare,tips,label", [
    (10.0, 3.0, 1), (10.0, 2.0, 0), (10.0, None, 0), (None, 1.0, 1), (float("nan"), 5.0, 0),
    (10.0, float("nan"), 0), (0.35, 0.07, 0), (4.95, 0.99, 1),
])
def test_big_tip_label(spark, fare, tips, label):
    df = spark.createDataFrame([(fare, tips)], "fare double, tips double")
    assert df.select(big_tip_label(F.col("tips"), F.col("fare"))).collect()[0][0] == label


def test_decode_and_line(spark):
    df = spark.createDataFrame([(1,), (8,), (None,), (39,)], "c long")
    assert [r[0] for r in df.select(decode_codes(F.col("c"))).collect()] == ["White", "Unknown", "Unknown", "Samaon"]
    row = spark.createDataFrame([(7.5, None, 30, 1, 1, 39)],
                                "w double, m boolean, a long, r long, p long, g long")
    line = row.select(csv_line([python_str(F.col("w"), "float"), python_str(F.col("m"), "bool"),
                                python_str(F.col("a"), "int"), decode_codes(F.col("r")),
                                python_str(F.col("p"), "int"), python_str(F.col("g"), "int")])).collect()[0][0]
    assert line == "7.5,None,30,White,1,39"


SPECIAL = [0.0, -0.0, 7.5, 8.0, 1e-05, 0.0001, 0.00015, 1e16, 1.5e16, 123456.789, 2.82879384806159e17,
           1e-320, 5e-324, 1.7976931348623157e308, float("nan"), float("inf"), float("-inf"), 0.1, 1 / 3, 9999999.999]


def test_python_float_text_special_values(spark):
    df = spark.createDataFrame([(v,) for v in SPECIAL], "x double")
    got = [r[0] for r in df.select(python_float_str(F.col("x"))).collect()]
    assert got == [str(v) for v in SPECIAL]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(allow_nan=True, allow_infinity=True), min_size=1, max_size=200))
def test_python_float_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(python_float_str(F.col("x"))).collect()]
    assert got == [str(v) for v in values]


def test_identity_buckets(spark):
    df = spark.createDataFrame([(11,), (12,), (-1,), (None,)], "m long")
    assert [r[0] for r in df.select(identity_bucket(F.col("m"), 12)).collect()] == [11, 0, 0, 0]


def test_calendar_parts_ignore_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP '2020-12-31 23:59:59 UTC' AS t UNION ALL SELECT TIMESTAMP '2019-01-06 00:00:00 UTC'")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        s = seconds_of(df, "t")
        rows = df.select(s.alias("s"), utc_month(s).alias("m"), utc_hour(s).alias("h"),
                         utc_weekday(s).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [(1609459199, 12, 23, 5), (1546732800, 1, 0, 1)]


def test_epoch_seconds_of_wall_clock_timestamps(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '1969-12-31 23:59:58.5' AS t")
    assert df.select(epoch_seconds(F.col("t"), without_zone=True)).collect()[0][0] == -2


def test_filter_valid_rows(spark):
    df = spark.createDataFrame([(1990, 1.0, 99), (1990, None, 30), (1990, 0.0, 30), (1979, 7.0, 30)],
                               "year long, w double, age long")
    kept = filter_valid_rows(df, "year", 1980, 2004, ["w", "age"]).collect()
    assert [tuple(r) for r in kept] == [(1990, 1.0, 99)]
    assert math.isclose(kept[0]["w"], 1.0)


def test_float_text_next_to_powers_of_two(spark):
    values = [2.0**e for e in range(-1022, 1024, 3)] + [2.0**89, -(2.0**-44), 9.999999999999999e22]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(python_float_str(F.col("x"))).collect()] == [str(v) for v in values]
