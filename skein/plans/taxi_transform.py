"""Taxi feature transforms: fit on train, save, and apply to other splits without refitting.

The preset recipe turns the 18 raw features into 17 ``_xf`` columns: three z-scores, two
vocabulary ids, four coordinate buckets, seven filled categories and the big-tip label.  It
is an ordinary ``pyspark.ml.Pipeline``; its fitted ``PipelineModel`` is the saved transform.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.hashing import selection_chance
from skein.operators.features import (
    BigTipLabeler,
    FillCategories,
    QuantileBucketizer,
    TopKVocabulary,
    ZScoreScaler,
    fit_boundaries,
    fitted_constants,
    top_tokens,
    vocabulary_counts,
)
from skein.operators.sampling import EVAL, TRAIN, hash_split
from skein.operators.schema import enforce_schema
from skein.plans import taxi_preset as P
from skein.plans.taxi_dataset import trips_table
from skein.plans.taxi_dataset_job import DatasetOutput, dataset_for, read_examples
from skein.session import new_run_dir, run_once
from skein.sources.stores import load_schema, read_store, write_table


def taxi_preprocessing(exact: bool = True) -> Pipeline:
    """The preset recipe as a pipeline of fitted and row-level stages.

    Stages are fitted one after another on rows that the earlier ones have transformed, so the
    vocabularies, which are joined to the rows, come after the other fitted stages.
    """
    return Pipeline(stages=[
        ZScoreScaler(inputCols=P.DENSE_FLOAT_FEATURES),
        QuantileBucketizer(inputCols=P.BUCKET_FEATURES, numBuckets=P.FEATURE_BUCKET_COUNT, exact=exact),
        TopKVocabulary(inputCols=P.VOCAB_FEATURES, topK=P.VOCAB_SIZE, numOovBuckets=P.OOV_SIZE),
        FillCategories(inputCols=P.CATEGORICAL_FEATURES),
        BigTipLabeler(tipsCol=P.LABEL_KEY, fareCol="fare", labelCol=f"{P.LABEL_KEY}_xf"),
    ])


def transformed_columns(df: DataFrame) -> DataFrame:
    """The ``_xf`` columns present in a transformed frame, in preset order."""
    return df.select(*[c for c in P.TRANSFORMED_COLUMNS if c in df.columns])


@dataclass
class TransformOutput:
    """Where the fitted transform and the transformed splits are stored."""

    folder: str

    @property
    def transform(self) -> str:
        return f"{self.folder}/transform"

    def transformed(self, split: str) -> str:
        return f"{self.folder}/transformed/{split}"


def run_analyze_and_transform(spark: SparkSession, dataset: DatasetOutput, folder: str,
                              recipe: Pipeline | None = None) -> TransformOutput:
    """Check train against its schema, fit the recipe, save it, write transformed train rows."""
    out = TransformOutput(folder)
    schema = load_schema(spark, dataset.schema)
    train = enforce_schema(read_examples(spark, dataset, TRAIN), schema)
    model = (recipe or taxi_preprocessing()).fit(train)
    model.write().overwrite().save(out.transform)
    write_table(transformed_columns(model.transform(train)), out.transformed(TRAIN))
    return out


def run_transform(spark: SparkSession, dataset: DatasetOutput, transform: str, folder: str,
                  split: str = EVAL) -> str:
    """Load the saved transform, check the split against the train schema, write it transformed."""
    schema = load_schema(spark, dataset.schema)
    rows = enforce_schema(read_examples(spark, dataset, split), schema)
    model = PipelineModel.load(transform)
    target = f"{folder}/transformed/{split}"
    write_table(transformed_columns(model.transform(rows)), target)
    return target


def transform_for(spark: SparkSession, tables: str) -> TransformOutput:
    """The fitted transform and both transformed splits for these tables, built once."""
    dataset = dataset_for(spark, tables)

    def build(folder: str) -> None:
        out = run_analyze_and_transform(spark, dataset, folder)
        run_transform(spark, dataset, out.transform, folder, EVAL)

    return TransformOutput(run_once(spark, "taxi-transform", (dataset.folder,), build))


def analyze_and_transform_job(spark: SparkSession, tables: str) -> DataFrame:
    """The transformed train rows written next to the transform fitted on them."""
    return read_store(spark, transform_for(spark, tables).transformed(TRAIN))


def transform_job(spark: SparkSession, tables: str) -> DataFrame:
    """The eval rows transformed with the saved train transform, as written."""
    return read_store(spark, transform_for(spark, tables).transformed(EVAL))


def analyze_job(spark: SparkSession, tables: str) -> DataFrame:
    """Fit every transform on train, save it, and list its fitted constants (no rows written)."""
    dataset = dataset_for(spark, tables)
    schema = load_schema(spark, dataset.schema)
    train = enforce_schema(read_examples(spark, dataset, TRAIN), schema)
    model = taxi_preprocessing().fit(train)
    model.write().overwrite().save(f"{new_run_dir(spark, 'taxi-analyze-only')}/transform")
    return fitted_constants(spark, model.stages)


# ---------------------------------------------------------------- single transforms on raw rows


def raw_split(spark: SparkSession, tables: str, split: str, rate: float = P.SAMPLE_RATE,
              fraction: float = P.TRAIN_FRACTION) -> DataFrame:
    """Raw base-query rows of one split, with ``unique_key``, copies included."""
    base = P.trip_base_query(trips_table(spark, tables)).withColumn("_u", selection_chance(F.col(P.ROW_ID)))
    rows = hash_split(base, "_u", rate, fraction).where(F.col("split") == split)
    return rows.drop("_u", "split").withColumnRenamed(P.ROW_ID, "unique_key")


def fit_z_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and population std of the filled dense features on raw train rows."""
    model = ZScoreScaler(inputCols=P.DENSE_FLOAT_FEATURES).fit(raw_split(spark, tables, TRAIN))
    rows = list(zip(model.getInputCols(), model.getOrDefault(model.means), model.getOrDefault(model.stds),
                    model.getOrDefault(model.counts)))
    return spark.createDataFrame(rows, "feature string, mean double, std_dev double, num_values long")


def apply_z_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Eval rows standardised with the train constants."""
    model = ZScoreScaler(inputCols=P.DENSE_FLOAT_FEATURES).fit(raw_split(spark, tables, TRAIN))
    eval_rows = raw_split(spark, tables, EVAL)
    return model.transform(eval_rows).select("unique_key", *[f"{c}_xf" for c in P.DENSE_FLOAT_FEATURES])


def fit_vocabularies(spark: SparkSession, tables: str) -> DataFrame:
    """The 1,000 most frequent payment types and companies of raw train rows, with ids and counts."""
    counts = vocabulary_counts(raw_split(spark, tables, TRAIN), P.VOCAB_FEATURES)
    return top_tokens(counts, P.VOCAB_SIZE).select("feature", "token", "id", "count")


def apply_vocabularies(spark: SparkSession, tables: str) -> DataFrame:
    """Eval payment types and companies as train vocabulary ids (unseen: a spare id)."""
    model = TopKVocabulary(inputCols=P.VOCAB_FEATURES, topK=P.VOCAB_SIZE, numOovBuckets=P.OOV_SIZE) \
        .fit(raw_split(spark, tables, TRAIN))
    return model.transform(raw_split(spark, tables, EVAL)).select(
        "unique_key", *[f"{c}_xf" for c in P.VOCAB_FEATURES])


def fit_quantile_boundaries(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct decile boundaries of the filled coordinates on raw train rows."""
    return fit_boundaries(raw_split(spark, tables, TRAIN), P.BUCKET_FEATURES, P.FEATURE_BUCKET_COUNT, exact=True)


def approx_quantile_boundaries(spark: SparkSession, tables: str) -> DataFrame:
    """The same boundaries from the bounded-memory quantile sketch."""
    return fit_boundaries(raw_split(spark, tables, TRAIN), P.BUCKET_FEATURES, P.FEATURE_BUCKET_COUNT,
                          exact=False, accuracy=10000)


def apply_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """Eval coordinates bucketed by the train boundaries."""
    model = QuantileBucketizer(inputCols=P.BUCKET_FEATURES, numBuckets=P.FEATURE_BUCKET_COUNT) \
        .fit(raw_split(spark, tables, TRAIN))
    return model.transform(raw_split(spark, tables, EVAL)).select(
        "unique_key", *[f"{c}_xf" for c in P.BUCKET_FEATURES])


# Reference SQL (DuckDB) for the single transforms on raw train and eval rows.
def _split_sql(condition: str) -> str:
    from skein.plans.taxi_dataset import CHANCE_SQL

    return f"(SELECT *, {CHANCE_SQL} AS u FROM taxi_trips) WHERE u < 0.1 AND {condition}"


def _filled(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 0 ELSE CAST({c} AS DOUBLE) END"


_TRAIN = _split_sql("u <= 0.1 * 0.75")
_EVAL = _split_sql("u > 0.1 * 0.75")

FIT_Z_SCORES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg({_filled(c)}) AS mean, stddev_pop({_filled(c)}) AS std_dev, "
    f"count(*) AS num_values FROM {_TRAIN}" for c in P.DENSE_FLOAT_FEATURES)

APPLY_Z_SCORES_SQL = f"WITH z AS ({FIT_Z_SCORES_SQL}), e AS (SELECT * FROM {_EVAL})\nSELECT unique_key, " + ", ".join(
    f"CAST(CASE WHEN (SELECT std_dev FROM z WHERE feature = '{c}') = 0 "
    f"THEN {_filled(c)} - (SELECT mean FROM z WHERE feature = '{c}') "
    f"ELSE ({_filled(c)} - (SELECT mean FROM z WHERE feature = '{c}')) / (SELECT std_dev FROM z WHERE feature = '{c}') "
    f"END AS FLOAT) AS {c}_xf" for c in P.DENSE_FLOAT_FEATURES) + " FROM e"

def _vocabulary_sql(train_from: str) -> str:
    return "WITH t AS (SELECT * FROM " + train_from + "), tokens AS (" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, coalesce({c}, '') AS token FROM t" for c in P.VOCAB_FEATURES) + """),
counts AS (SELECT feature, token, count(*) AS count FROM tokens
           WHERE token <> '' AND strpos(token, chr(10)) = 0 AND strpos(token, chr(13)) = 0
           GROUP BY feature, token)
SELECT feature, token, id, count FROM (
  SELECT feature, token, CAST(row_number() OVER (PARTITION BY feature ORDER BY count DESC, token DESC) - 1 AS BIGINT)
         AS id, count FROM counts)
WHERE id < 1000
"""


FIT_VOCABULARIES_SQL = _vocabulary_sql(_TRAIN)

def _boundaries_sql(train_from: str) -> str:
    return "WITH t AS (SELECT * FROM " + train_from + "), vals AS (" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, {_filled(c)} AS v FROM t" for c in P.BUCKET_FEATURES) + """),
ranked AS (SELECT feature, v, count(*) OVER (PARTITION BY feature ORDER BY v) AS cum,
                  count(*) OVER (PARTITION BY feature) AS n FROM vals),
cands AS (SELECT DISTINCT feature, (SELECT min(v) FROM ranked r2 WHERE r2.feature = k.feature AND r2.cum * 10 >= k.i * r2.n)
                 AS boundary
          FROM (SELECT DISTINCT feature, i FROM ranked, range(1, 10) q(i)) k)
SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY boundary) - 1 AS BIGINT) AS position, boundary
FROM cands
"""


FIT_QUANTILE_BOUNDARIES_SQL = _boundaries_sql(_TRAIN)

APPLY_BUCKETS_SQL = f"WITH bounds AS ({FIT_QUANTILE_BOUNDARIES_SQL}), e AS (SELECT * FROM {_EVAL})\nSELECT unique_key, " \
    + ", ".join(f"(SELECT count(*) FROM bounds WHERE feature = '{c}' AND boundary <= {_filled('e.' + c)}) AS {c}_xf"
                for c in P.BUCKET_FEATURES) + " FROM e"


def _analyze_sql() -> str:
    from skein.plans.taxi_dataset_job import TAXI_DATASET_JOB_SQL

    train = f"({TAXI_DATASET_JOB_SQL}) WHERE split = 'train'"
    moments = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, '{kind}' AS kind, NULL::BIGINT AS position, {agg}({_filled(c)}) AS number, "
        f"NULL::VARCHAR AS text FROM {train}"
        for c in P.DENSE_FLOAT_FEATURES for kind, agg in [("mean", "avg"), ("std_dev", "stddev_pop")])
    return (moments
            + "\nUNION ALL\nSELECT feature, 'token', id, NULL::DOUBLE, token FROM (" + _vocabulary_sql(train) + ")"
            + "\nUNION ALL\nSELECT feature, 'boundary', position, boundary, NULL::VARCHAR FROM ("
            + _boundaries_sql(train) + ")")


# Reference SQL (DuckDB): every constant the recipe fits on the dataset job's train examples.
ANALYZE_JOB_SQL = _analyze_sql()
