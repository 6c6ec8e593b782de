"""The taxi dataset job and the queries that read its outputs.

The job samples and splits raw trips by key hash, narrows them to examples, redistributes
them, writes one example folder per split, profiles every split in one pass over the written
examples, and infers the feature schema from the train statistics.  Later jobs (transforms,
training, evaluation) read these saved outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.profile import top_values
from skein.operators.sampling import EVAL, TRAIN
from skein.operators.schema import FeatureSchema, SchemaViolation, conformance_report, schema_table
from skein.plans import taxi_preset as P
from skein.plans.example_sets import ExampleSets, build_example_sets
from skein.plans.taxi_dataset import shuffled_examples, trips_table
from skein.session import new_run_dir, run_once
from skein.sources.tables import table_version
from skein.sources.stores import load_schema, read_store, write_table


RANKED_VALUES = 1000
STOPPED = "dataset job stopped"


class DatasetOutput(ExampleSets):
    """Where a dataset run left its outputs."""

    @property
    def value_ranks(self) -> str:
        return f"{self.folder}/value_ranks"

    @property
    def coverage(self) -> str:
        return f"{self.folder}/coverage"


def run_dataset_job(spark: SparkSession, trips: DataFrame, folder: str, rate: float = P.SAMPLE_RATE,
                    fraction: float = P.TRAIN_FRACTION, salt: int = 0) -> DatasetOutput:
    """Write examples per split, statistics per split and the schema inferred from train.

    Also saved are each split's most frequent text values by rank, and how many rows hold a value
    of the train domain.
    """
    build_example_sets(P.trip_base_query(trips), folder, rate, fraction, key=P.ROW_ID, salt=salt)
    out = DatasetOutput(folder)
    counts = read_store(spark, out.value_counts)
    write_table(top_values(counts, RANKED_VALUES, by=["split"]), out.value_ranks)
    allowed = [(f.name, value) for f in load_schema(spark, out.schema).features if f.domain is not None for value in f.values]
    domain = spark.createDataFrame(allowed, "feature string, value string")
    inside = counts.join(F.broadcast(domain), ["feature", "value"], "left_semi")
    write_table(inside.groupBy("split", "feature").agg(F.sum("count").alias("num_in_domain")), out.coverage)
    return out


def dataset_for(spark: SparkSession, tables: str, rate: float = P.SAMPLE_RATE,
                fraction: float = P.TRAIN_FRACTION) -> DatasetOutput:
    """The dataset job's output for these tables and parameters, built again when the trips change."""
    folder = run_once(spark, "taxi-dataset", (tables, table_version(spark, tables, [P.TRIPS]), rate, fraction),
                      lambda f: run_dataset_job(spark, trips_table(spark, tables), f, rate, fraction))
    return DatasetOutput(folder)


def read_examples(spark: SparkSession, out: DatasetOutput, split: str | None = None) -> DataFrame:
    """Examples of one split (or all, with ``split``) in feature order."""
    examples = read_store(spark, out.examples)
    if split is None:
        return examples.select("split", *P.FEATURES)
    return examples.where(F.col("split") == split).select(*P.FEATURES)


def taxi_dataset_job(spark: SparkSession, tables: str, rate: float = P.SAMPLE_RATE,
                     fraction: float = P.TRAIN_FRACTION) -> DataFrame:
    """The dataset job's examples read back from its split folders, with their split."""
    return read_examples(spark, dataset_for(spark, tables, rate, fraction))


def interrupted_then_rerun(spark: SparkSession, trips: DataFrame, folder: str, rate: float, fraction: float,
                           stop_partition: int = 0) -> DatasetOutput:
    """Start the dataset job, stop it part-way through the example write, then run it again.

    The stop is a task failure in one partition while other tasks have already finished;
    Spark aborts the job and its committed task files stay in the hidden staging folder.  The
    rerun with the same arguments replaces everything.
    """
    examples = shuffled_examples(trips, rate, fraction)
    stopping = examples.where(F.when(F.spark_partition_id() == stop_partition,
                                     F.raise_error(F.lit(STOPPED))).otherwise(F.lit(True)))
    try:
        write_table(stopping, f"{folder}/examples", partition_by=["split"])
    except Exception as error:
        if STOPPED not in str(error):
            raise
    return run_dataset_job(spark, trips, folder, rate, fraction)


def rebuild_dataset_after_stop(spark: SparkSession, tables: str, rate: float = P.SAMPLE_RATE,
                               fraction: float = P.TRAIN_FRACTION) -> DataFrame:
    """The examples readable after a stopped run followed by a complete rerun."""
    folder = new_run_dir(spark, "taxi-dataset-rerun")
    out = interrupted_then_rerun(spark, trips_table(spark, tables), folder, rate, fraction)
    return read_examples(spark, out)


def split_statistics_job(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics of each written split, read back from where the dataset job saved them."""
    out = dataset_for(spark, tables)
    stats = read_store(spark, out.statistics)
    return stats.select("split", "feature", "type", "num_present", "num_missing", "mean", "std_dev",
                        "num_zeros", "min", "max", "unique", "avg_length")


def train_schema(spark: SparkSession, tables: str) -> FeatureSchema:
    """The feature schema the dataset job inferred from train and saved."""
    return load_schema(spark, dataset_for(spark, tables).schema)


def infer_feature_schema(spark: SparkSession, tables: str) -> DataFrame:
    """The saved train schema, reloaded: type, required, valency and domain per feature."""
    return schema_table(spark, train_schema(spark, tables))


def infer_string_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Allowed values of each low-cardinality text feature, from the saved train schema."""
    schema = train_schema(spark, tables)
    rows = [(f.name, v) for f in schema.features if f.domain is not None for v in f.values]
    return spark.createDataFrame(rows, "feature string, value string")


def conform_eval_to_train_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Violations of the train schema in the eval split, per feature.

    The report is saved first; if it holds any violation, ``SchemaViolation`` is raised after that.
    """
    out = dataset_for(spark, tables)
    folder = new_run_dir(spark, "eval-conformance")
    write_table(conformance_report(read_examples(spark, out, EVAL), load_schema(spark, out.schema)), folder)
    report = read_store(spark, folder)
    broken = report.where("violations > 0").select("feature", "violations").collect()
    if broken:
        raise SchemaViolation(f"eval rows break the train schema; report in {folder}: {[tuple(r) for r in broken]}")
    return report


def conform_requests_to_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Violations of the train schema (without the tip) in the raw scoring requests."""
    from skein.sources.tables import read_table

    schema = train_schema(spark, tables).without([P.LABEL_KEY])
    return conformance_report(read_table(spark, tables, P.REQUESTS), schema)


# Reference SQL (DuckDB): the rows of the dataset job's example folders, with their split.
def _dataset_sql() -> str:
    from skein.plans.taxi_dataset import CHANCE_SQL, HOUR_SQL, MONTH_SQL, SECONDS_SQL, WEEKDAY_SQL

    return f"""
SELECT CASE WHEN {CHANCE_SQL} > 0.1 * 0.75 THEN 'eval' ELSE 'train' END AS split,
       pickup_community_area, CAST(fare AS FLOAT) AS fare, {MONTH_SQL} AS trip_start_month,
       {HOUR_SQL} AS trip_start_hour, {WEEKDAY_SQL} AS trip_start_day, {SECONDS_SQL} AS trip_start_timestamp,
       CAST(pickup_latitude AS FLOAT) AS pickup_latitude, CAST(pickup_longitude AS FLOAT) AS pickup_longitude,
       CAST(dropoff_latitude AS FLOAT) AS dropoff_latitude, CAST(dropoff_longitude AS FLOAT) AS dropoff_longitude,
       CAST(trip_miles AS FLOAT) AS trip_miles, pickup_census_tract, dropoff_census_tract, payment_type, company,
       trip_seconds, dropoff_community_area, CAST(tips AS FLOAT) AS tips
FROM taxi_trips WHERE {CHANCE_SQL} < 0.1
"""


TAXI_DATASET_JOB_SQL = _dataset_sql()


def _schema_sql() -> dict[str, str]:
    """Reference SQL (DuckDB) for the statistics, schema and conformance reports."""
    from skein.plans.taxi_profile import _TYPES

    example_type = {c: ("BYTES" if _TYPES[c] == "STRING" else _TYPES[c]) for c in P.FEATURES}
    data = f"WITH d AS ({TAXI_DATASET_JOB_SQL}), train AS (SELECT * FROM d WHERE split = 'train')\n"

    def stats(c: str) -> str:
        kind = _TYPES[c]
        if kind == "STRING":
            return (f"SELECT split, '{c}' AS feature, 'STRING' AS type, count({c}) AS num_present, "
                    f"count(*) - count({c}) AS num_missing, NULL::DOUBLE AS mean, NULL::DOUBLE AS std_dev, "
                    f"NULL::BIGINT AS num_zeros, NULL::DOUBLE AS min, NULL::DOUBLE AS max, "
                    f"count(DISTINCT {c}) AS unique, avg(strlen({c})) AS avg_length FROM d GROUP BY split")
        v = f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"
        return (f"SELECT split, '{c}' AS feature, '{kind}' AS type, count({c}) AS num_present, "
                f"count(*) - count({c}) AS num_missing, avg({v}) AS mean, stddev_pop({v}) AS std_dev, "
                f"count(*) FILTER (WHERE CAST({c} AS DOUBLE) = 0) AS num_zeros, min({v}) AS min, max({v}) AS max, "
                f"NULL::BIGINT AS unique, NULL::DOUBLE AS avg_length FROM d GROUP BY split")

    schema_rows = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, '{example_type[c]}' AS type, count({c}) = count(*) AS required, "
        f"TRUE AS single_valued, "
        + (f"CASE WHEN count(DISTINCT {c}) <= 100 THEN '{c}' END" if example_type[c] == "BYTES" else "NULL::VARCHAR")
        + " AS domain FROM train" for c in P.FEATURES)
    domains = "\nUNION ALL\n".join(
        f"SELECT DISTINCT '{c}' AS feature, {c} AS value FROM train WHERE {c} IS NOT NULL "
        f"AND (SELECT count(DISTINCT {c}) FROM train) <= 100" for c in P.STRING_FEATURES)
    conform_eval = data + ", s AS (" + schema_rows + ")\nSELECT s.feature, s.type, s.required, CAST(CASE " + " ".join(
        f"WHEN s.feature = '{c}' THEN (SELECT count(*) FROM d WHERE split = 'eval' AND {c} IS NULL)"
        for c in P.FEATURES) + " END * CAST(s.required AS INT) AS BIGINT) AS violations FROM s"
    conform_requests = data + ", s AS (" + schema_rows + ")\nSELECT s.feature, s.type, s.required, CAST(CASE " + " ".join(
        f"WHEN s.feature = '{c}' THEN (SELECT count(*) FROM trip_requests WHERE {c} IS NULL)"
        for c in P.FEATURES if c != P.LABEL_KEY) + f" END * CAST(s.required AS INT) AS BIGINT) AS violations " \
        f"FROM s WHERE s.feature <> '{P.LABEL_KEY}'"
    return {
        "split_statistics_job": data + "\nUNION ALL\n".join(stats(c) for c in P.FEATURES),
        "infer_feature_schema": data + schema_rows,
        "infer_string_domains": data + domains,
        "conform_eval_to_train_schema": conform_eval,
        "conform_requests_to_schema": conform_requests,
    }


_SCHEMA_SQL = _schema_sql()
SPLIT_STATISTICS_JOB_SQL = _SCHEMA_SQL["split_statistics_job"]
INFER_FEATURE_SCHEMA_SQL = _SCHEMA_SQL["infer_feature_schema"]
INFER_STRING_DOMAINS_SQL = _SCHEMA_SQL["infer_string_domains"]
CONFORM_EVAL_TO_TRAIN_SCHEMA_SQL = _SCHEMA_SQL["conform_eval_to_train_schema"]
CONFORM_REQUESTS_TO_SCHEMA_SQL = _SCHEMA_SQL["conform_requests_to_schema"]
