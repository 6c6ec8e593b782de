"""Checks on models in use: calibration, comparison on shared trips, and drift of the features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.hashing import selection_chance
from skein.functions.values import big_tip_label
from skein.operators import evaluation as E
from skein.operators.sampling import TRAIN
from skein.plans import taxi_preset as P
from skein.plans.taxi_dataset_job import dataset_for, read_examples
from skein.plans.taxi_evaluation import SLICE_KEYS, scored_trips, trip_score_summary, write_evaluation
from skein.session import new_run_dir
from skein.sources.stores import load_schema, read_store, write_table
from skein.sources.tables import read_table

CALIBRATION_BINS = 10
JACKKNIFE_PARTS = 20


def calibration_error(histogram: DataFrame, keys: list[str], bins: int = CALIBRATION_BINS) -> DataFrame:
    """Expected calibration error per slice: the gaps between labels and predictions of equal-width
    bins, weighted by their examples."""
    width = E.CALIBRATION_BUCKETS // bins
    bucket = F.least(F.greatest(F.col("bucket"), F.lit(1)), F.lit(E.CALIBRATION_BUCKETS))
    merged = histogram.groupBy(*keys, F.floor((bucket - 1) / width).alias("bin")).agg(
        F.sum("example_count").alias("n"), F.abs(F.sum("label_sum") - F.sum("prediction_sum")).alias("gap"))
    return merged.groupBy(*keys).agg(F.sum("n").alias("example_count"), (F.sum("gap") / F.sum("n")).alias("calibration_error"))


def calibration_error_by_slice(spark: SparkSession, tables: str) -> DataFrame:
    """Calibration error of each model, overall and per start hour, from the stored histogram."""
    paths = write_evaluation(spark, trip_score_summary(spark, tables), SLICE_KEYS, new_run_dir(spark, "trip-score-evaluation"))
    return calibration_error(read_store(spark, paths["calibration"]), SLICE_KEYS)


def metric_confidence_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and ROC area of each model with 95% intervals, overall and per start hour, stored and read back."""
    scored = scored_trips(spark, tables, extra=["unique_key"])
    dealt = scored.withColumn("part", F.floor(selection_chance(F.col("unique_key")) * JACKKNIFE_PARTS))
    folder = new_run_dir(spark, "metric-intervals")
    write_table(E.jackknife_intervals(dealt, ["model_name"], "trip_start_hour", "part"), folder)
    return read_store(spark, folder).select(*SLICE_KEYS, "metric", "value", "low", "high")


def model_comparison_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every two models side by side, on the trips that both have scored.

    Of several scores that a model gave a trip, the latest counts.
    """
    trips = read_table(spark, tables, P.TRIPS).groupBy("unique_key").agg(
        F.min(big_tip_label(F.col("tips"), F.col("fare"))).alias("label"))
    latest = (read_table(spark, tables, P.SCORES).where("prediction is not null").groupBy("unique_key", "model_name")
              .agg(F.max_by("prediction", F.struct("scored_at", "score_id")).alias("prediction")))
    scored = latest.join(trips, "unique_key")
    other = latest.select("unique_key", F.col("model_name").alias("model_b"), F.col("prediction").alias("prediction_b"))
    pairs = scored.withColumnsRenamed({"model_name": "model_a", "prediction": "prediction_a"}).join(other, "unique_key")
    pairs = pairs.where("model_a < model_b").checkpoint(eager=True)
    keys = ["model_a", "model_b"]
    agree = (F.col("prediction_a") > 0.5) == (F.col("prediction_b") > 0.5)
    result = pairs.groupBy(*keys).agg(F.count("*").alias("example_count"), F.avg(agree.cast("double")).alias("agreement"))
    for side in ("a", "b"):
        summary = E.sliced_summary(pairs, keys, None, prediction=f"prediction_{side}")
        losses = E.binary_metrics(summary, keys).select(*keys, F.col("log_loss").alias(f"log_loss_{side}"))
        areas = E.auc_metrics(summary, keys).select(*keys, F.col("auc").alias(f"auc_{side}"))
        result = result.join(losses, keys).join(areas, keys)
    return result.select(*keys, "example_count", "log_loss_a", "log_loss_b", "auc_a", "auc_b", "agreement")


def training_serving_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Per categorical feature, the value whose share differs most between train rows and requests."""
    features = [*P.STRING_FEATURES, *P.CATEGORICAL_FEATURES]

    def counts(rows: DataFrame, side: str) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features])
        return rows.select(F.inline(entries)).groupBy("feature", "value").agg(F.count("*").alias("n")).withColumn("side", F.lit(side))

    both = counts(read_examples(spark, dataset_for(spark, tables), TRAIN), "train").union(
        counts(read_table(spark, tables, P.REQUESTS), "serving"))
    values = both.groupBy("feature", "value").agg(*[
        F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0)).alias(side) for side in ("train", "serving")])
    totals = values.groupBy("feature").agg(*[total.alias(f"{side}_{name}") for side in ("train", "serving") for name, total in (
        ("rows", F.sum(side)), ("present", F.sum(F.when(F.col("value").isNotNull(), F.col(side)).otherwise(0))))])
    share = {side: F.try_divide(F.col(side), F.col(f"{side}_present")) for side in ("train", "serving")}
    apart = values.join(F.broadcast(totals), "feature").withColumn(
        "apart", F.when(F.col("value").isNotNull(), F.abs(share["train"] - share["serving"])))
    missing = [(1 - F.try_divide(F.first(f"{side}_present"), F.first(f"{side}_rows"))).alias(f"{side}_missing") for side in ("train", "serving")]
    return apart.groupBy("feature").agg(*missing, F.max("apart").alias("distance"), F.max_by("value", "apart").alias("value"))


def value_rank_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """How often the 1,000 most frequent values of each text feature occur in each split."""
    return read_store(spark, dataset_for(spark, tables).value_ranks).select("split", "feature", "rank", "value", "count")


def split_feature_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """The share of each split's rows whose text value is in the domain learned from train."""
    out = dataset_for(spark, tables)
    with_domain = [f.name for f in load_schema(spark, out.schema).features if f.domain is not None]
    rows = read_store(spark, out.statistics).where(F.col("feature").isin(P.STRING_FEATURES))
    found = rows.join(read_store(spark, out.coverage), ["split", "feature"], "left")
    has_domain = F.col("feature").isin(with_domain)
    inside = F.when(has_domain, F.coalesce("num_in_domain", F.lit(0)))
    return found.select("split", "feature", has_domain.alias("has_domain"), "num_rows", "num_present",
                        inside.alias("num_in_domain"), (inside / F.col("num_rows")).alias("share"))
