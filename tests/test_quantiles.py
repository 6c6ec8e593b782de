"""Exact and sketched quantiles against a brute-force computation on rows built here."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from skein.operators.quantiles import approx_quantiles, decile_probs, exact_quantiles


def lower_quantile(values, k, n):
    ordered = sorted(values)
    need = math.ceil(k * len(ordered) / n)
    return ordered[max(need, 1) - 1]


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for group in ["hot", "wide", "tiny", "ties"]:
        if group == "hot":
            values = [1.0] * 700 + [rng.uniform(-5, 5) for _ in range(300)]
        elif group == "wide":
            values = [rng.gauss(0, 1e6) for _ in range(997)]
        elif group == "tiny":
            values = [3.0]
        else:
            values = [float(i % 4) for i in range(40)]
        rows += [(group, v) for v in values]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["q"]): r["v"] for r in exact_quantiles(df, ["g"], "v", decile_probs(10) + [(1, 2)]).collect()}
    probs = decile_probs(10) + [(1, 2)]
    for group in ["hot", "wide", "tiny", "ties"]:
        values = [v for g, v in rows if g == group]
        for q, (k, n) in enumerate(probs):
            assert got[(group, q)] == lower_quantile(values, k, n), (group, k, n)


def test_sketch_within_one_percent_rank(spark):
    rng = random.Random(9)
    values = [rng.expovariate(1.0) for _ in range(20000)]
    df = spark.createDataFrame([("x", v) for v in values], "g string, v double").repartition(7)
    got = {r["q"]: r["v"] for r in approx_quantiles(df, ["g"], "v", [k / 10 for k in range(1, 10)], 1000).collect()}
    ordered = sorted(values)
    n = len(ordered)
    for q in range(9):
        rank = ordered.index(got[q]) + 1
        assert abs(rank - (q + 1) / 10 * n) <= 0.01 * n


def test_exact_quantiles_ignore_partitioning(spark):
    df = spark.range(0, 5000).select(F.lit("a").alias("g"), (F.col("id") % 97).cast("double").alias("v"))
    one = sorted(tuple(r) for r in exact_quantiles(df.coalesce(1), ["g"], "v", decile_probs(10)).collect())
    many = sorted(tuple(r) for r in exact_quantiles(df.repartition(13), ["g"], "v", decile_probs(10), 5).collect())
    assert one == many
