"""Example sets from a user's own query: checked types, lists, statistics and schema."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skein.functions.hashing import selection_chance
from skein.plans import orders
from skein.plans.example_sets import build_example_sets, split_examples
from skein.session import new_run_dir
from skein.sources.stores import load_schema, path_exists, read_store
from skein.sources.tables import query_source, read_table


def test_types_that_examples_cannot_hold_fail_before_anything_is_written(spark):
    for column in ["true AS flag", "current_timestamp() AS at", "array(array(1)) AS nested", "map('a', 1) AS m", "1.5BD AS price"]:
        rows = spark.sql(f"SELECT string(id) AS row_id, {column} FROM range(9)")
        folder = new_run_dir(spark, "unsupported")
        with pytest.raises(TypeError, match="unsupported"):
            build_example_sets(rows, folder, rate=1.0, fraction=0.5)
        assert not path_exists(spark, folder)
    with pytest.raises(TypeError, match="row_id"):
        split_examples(spark.range(3).withColumnRenamed("id", "row_id"), 1.0, 0.5)
    with pytest.raises(ValueError, match="split"):
        split_examples(spark.sql("SELECT 'a' AS row_id, 'x' AS split"), 1.0, 0.5)


def test_statistics_and_schema_worked_out_by_hand(spark):
    # Made-up rows, all in train: a rate of 1 and a fraction of 1 keep every key there.
    rows = spark.createDataFrame(
        [("a", 1.0, "x", [1.0, 3.0], ["p", "pé"]), ("b", math.nan, None, [], []), ("c", None, "x", [math.nan, 5.0, None], ["p"]),
         ("d", 4.0, "y", None, None), (None, 9.0, "z", [7.0], ["q"])],
        "row_id string, price double, kind string, sizes array<double>, tags array<string>")
    out = build_example_sets(rows, new_run_dir(spark, "by-hand"), rate=1.0, fraction=1.0)
    examples = read_store(spark, out.examples)
    assert examples.count() == 4 and {r.split for r in examples.collect()} == {"train"}
    found = {r.feature: r for r in read_store(spark, out.statistics).collect()}
    price, kind, sizes, tags = (found[name] for name in ["price", "kind", "sizes", "tags"])
    assert (price.num_rows, price.num_present, price.num_missing, price.mean, price.std_dev, price.min, price.max) == (4, 3, 1, 2.5, 1.5, 1, 4)
    assert (kind.num_present, kind.unique, kind.avg_length, kind.mean) == (3, 2, 1.0, None)
    assert (sizes.num_present, sizes.mean, sizes.min, sizes.max, sizes.unique) == (3, 3.0, 1.0, 5.0, None)
    assert (sizes.min_values, sizes.max_values, sizes.total_values, sizes.avg_values) == (0, 3, 5, 5 / 3)
    assert sizes.length_edges == [0, 0, 0, 0, 2, 2, 2, 3, 3, 3, 3]
    assert (tags.unique, tags.avg_length, tags.total_values, tags.mean) == (2, 5 / 3, 3, None)
    schema = load_schema(spark, out.schema)
    assert {f.name: (f.type, f.single_valued, f.required) for f in schema.features} == {
        "price": ("FLOAT", True, False), "kind": ("BYTES", True, False), "sizes": ("FLOAT", False, False), "tags": ("BYTES", False, False)}
    assert schema.get("tags").values == ["p", "pé"]


def test_splits_follow_the_key_alone(spark, odd):
    rows = query_source(spark, orders.ORDER_FEATURES_QUERY, {t: read_table(spark, odd, t) for t in orders.TABLES})
    changed = rows.withColumn("o_totalprice", F.lit(0.0)).repartition(11, "o_orderpriority")
    sizes = [split_examples(r, 0.1, 0.75).groupBy("split").count().orderBy("split").collect() for r in (rows, changed)]
    assert sizes[0] == sizes[1] and len(sizes[0]) == 2
    expected = rows.where(selection_chance(F.col("row_id")) < 0.1).count()
    assert sum(r["count"] for r in sizes[0]) == expected


def test_no_rows_give_empty_sets(spark):
    rows = spark.sql("SELECT string(id) AS row_id, id AS n, array(id) AS ids FROM range(5)")
    out = build_example_sets(rows, new_run_dir(spark, "no-rows"), rate=0.0, fraction=0.75)
    assert load_schema(spark, out.schema).names() == ["n", "ids"]


def test_lists_of_one_length_fix_it_in_the_schema(spark):
    from skein.operators.schema import SchemaViolation, require_schema

    rows = spark.sql("SELECT string(id) AS row_id, array(id, id) AS pair, sequence(0, id) AS any FROM range(6)")
    schema = load_schema(spark, build_example_sets(rows, new_run_dir(spark, "pairs"), 1.0, 1.0).schema)
    assert (schema.get("pair").length, schema.get("any").length) == (2, None)
    require_schema(rows, schema)
    with pytest.raises(SchemaViolation, match="pair: 6"):
        require_schema(rows.withColumn("pair", F.array(F.lit(1))), schema)
