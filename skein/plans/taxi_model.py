"""The taxi model job: train the big-tip classifier, save it with its transform, evaluate it.

The saved serving model is one ``PipelineModel``: narrow raw rows to example types, apply
the fitted train transform, assemble model inputs and score.  It accepts raw rows without a
tip or label, so batch scoring (and streaming scoring) needs nothing else.  The evaluation
model is the same pipeline with the label stage kept, so eval rows come out with their raw
features, label and prediction side by side and can be sliced by raw values.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.values import big_tip_label
from skein.operators import evaluation as E
from skein.operators.features import BigTipLabeler, TopKVocabulary, ZScoreScaler
from skein.operators.sampling import EVAL, TRAIN, training_batches, with_position
from skein.operators.schema import FeatureSchema, require_schema
from skein.operators.trainers import Trainer, train_with
from skein.operators.training import (
    InputAssembler,
    NarrowToExamples,
    WideDeepClassifier,
    WideDeepModel,
    assemble_inputs,
    linear_feature_stages,
    probability_of_one,
)
from skein.plans import taxi_preset as P
from skein.plans.taxi_dataset_job import dataset_for, read_examples
from skein.plans.taxi_transform import TransformOutput, raw_split, transform_for
from skein.session import new_run_dir, run_once
from skein.sources.stores import load_schema, read_store, save_document, write_table
from skein.sources.tables import read_table

EXPORTED = ["accuracy", "auc", "auc_precision_recall"]
# Training settings of the preset: rounds of parameter averaging, each one pass, Adagrad rate,
# seed and batch size.  Runs repeat for the same seed and shard count, whatever the session.
FOREST_SETTINGS = MappingProxyType({"numTrees": 30, "maxDepth": 6, "seed": 11})
TRAINING = {"rounds": 20, "learningRate": 0.1, "seed": 0, "batchSize": 40}


@dataclass
class ModelOutput:
    """Where a model run stores its artefacts."""

    folder: str

    @property
    def serving(self) -> str:
        return f"{self.folder}/serving_model"

    @property
    def evaluation_model(self) -> str:
        return f"{self.folder}/evaluation_model"

    @property
    def checkpoints(self) -> str:
        return f"{self.folder}/checkpoints"

    @property
    def metrics(self) -> str:
        return f"{self.folder}/metrics"

    @property
    def evaluation(self) -> str:
        return f"{self.folder}/evaluation"


def wide_deep(checkpoints: str = "", **overrides) -> WideDeepClassifier:
    settings = {**TRAINING, **overrides}
    return WideDeepClassifier(hiddenUnits=P.HIDDEN_UNITS, checkpointPath=checkpoints, **settings)


def bundle(transform: PipelineModel, classifier: WideDeepModel, keep_label: bool) -> PipelineModel:
    """Raw rows in, probability out: narrowing, the fitted transform, assembly, classifier."""
    stages = [NarrowToExamples(inputCols=P.FEATURES)]
    stages += [s for s in transform.stages if keep_label or not isinstance(s, BigTipLabeler)]
    stages += [InputAssembler(), classifier]
    return PipelineModel(stages=stages)


def run_trainer(spark: SparkSession, fitted: TransformOutput, folder: str, **overrides) -> DataFrame:
    """Train on transformed train rows, evaluate on all transformed eval rows, save models and
    metrics; returns the exported metrics ``(name, value)``."""
    out = ModelOutput(folder)
    train = assemble_inputs(read_store(spark, fitted.transformed(TRAIN)))
    classifier = wide_deep(out.checkpoints, **overrides).fit(train)
    transform = PipelineModel.load(fitted.transform)
    bundle(transform, classifier, keep_label=False).write().overwrite().save(out.serving)
    bundle(transform, classifier, keep_label=True).write().overwrite().save(out.evaluation_model)
    scored = classifier.transform(assemble_inputs(read_store(spark, fitted.transformed(EVAL))))
    summary = E.sliced_summary(scored, [], None, "label", "probability")
    metrics = E.join_slices(E.binary_metrics(summary, []), E.auc_metrics(summary, []), [])
    exported = E.export_metrics(metrics, [], EXPORTED)
    rows = {r["name"]: r["value"] for r in exported.collect()}
    save_document(spark, rows, out.metrics)
    return spark.createDataFrame(list(rows.items()), "name string, value double")


def eval_slices(spark: SparkSession, scored: DataFrame, folder: str) -> DataFrame:
    """Overall and per-hour metrics of scored eval rows; metrics, curves and calibration stored."""
    summary = E.sliced_summary(scored, [], "trip_start_hour", "label", "prediction").checkpoint(eager=True)
    keys = ["is_overall", "trip_start_hour"]
    write_table(E.sliced_metrics(summary, keys), f"{folder}/metrics")
    write_table(E.threshold_curves(summary, keys), f"{folder}/threshold_curves")
    write_table(E.calibration_histogram(summary, keys), f"{folder}/calibration")
    return read_store(spark, f"{folder}/metrics")


def score_eval_rows(spark: SparkSession, tables: str, evaluation_model: str) -> DataFrame:
    """Raw eval rows with raw features, label and the model's prediction."""
    model = PipelineModel.load(evaluation_model)
    eval_rows = read_examples(spark, dataset_for(spark, tables), EVAL)
    scored = model.transform(eval_rows)
    return scored.select("trip_start_hour", "payment_type", "company",
                         F.col(f"{P.LABEL_KEY}_xf").alias("label"), F.col("probability").alias("prediction"))


def run_model_job(spark: SparkSession, tables: str, folder: str) -> ModelOutput:
    """Fit and apply the transform, train, save both models, export metrics, slice the eval."""
    out = ModelOutput(folder)
    run_trainer(spark, transform_for(spark, tables), folder)
    eval_slices(spark, score_eval_rows(spark, tables, out.evaluation_model), out.evaluation)
    return out


def model_for(spark: SparkSession, tables: str) -> ModelOutput:
    """The saved model of these tables, trained once and reused by later jobs."""
    transform = transform_for(spark, tables)
    return ModelOutput(run_once(spark, "taxi-model", (transform.folder, tuple(sorted(TRAINING.items()))),
                                lambda f: run_model_job(spark, tables, f)))


SLICED_COLUMNS = ["is_overall", "trip_start_hour", "example_count", "accuracy", "auc", "auc_precision_recall",
                  "label_mean", "prediction_mean"]


def taxi_model_job(spark: SparkSession, tables: str) -> DataFrame:
    """The model job's eval metrics by slice, as stored by the job (run once per tables and code)."""
    out = model_for(spark, tables)
    return read_store(spark, f"{out.evaluation}/metrics").select(*SLICED_COLUMNS)


def trainer_job(spark: SparkSession, tables: str) -> DataFrame:
    """The trainer step's exported metrics (normalised names), as saved by the model job."""
    import json

    from skein.sources.stores import load_document

    metrics = json.loads(load_document(spark, model_for(spark, tables).metrics))
    return spark.createDataFrame(sorted(metrics.items()), "name string, value double")


def model_analysis_job(spark: SparkSession, tables: str) -> DataFrame:
    """Score the raw eval split with the saved evaluation model; store and return slices."""
    out = model_for(spark, tables)
    scored = score_eval_rows(spark, tables, out.evaluation_model)
    metrics = eval_slices(spark, scored, new_run_dir(spark, "taxi-model-analysis"))
    return metrics.select("is_overall", "trip_start_hour", "example_count", "label_mean", "auc",
                          "auc_precision_recall")


def score_for_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Eval rows with raw hour, payment type and company, label and prediction."""
    return score_eval_rows(spark, tables, model_for(spark, tables).evaluation_model)


def request_schema(spark: SparkSession, tables: str) -> FeatureSchema:
    """What scoring requests must look like: the train schema without the tip."""
    return load_schema(spark, dataset_for(spark, tables).schema).without([P.LABEL_KEY])


def serving_model(spark: SparkSession, tables: str, requests: DataFrame) -> PipelineModel:
    """The saved serving model, once ``requests`` have been checked against the schema."""
    require_schema(requests, request_schema(spark, tables))
    return PipelineModel.load(model_for(spark, tables).serving)


def score_requests(spark: SparkSession, tables: str, requests: DataFrame) -> DataFrame:
    """Score raw requests with the saved serving model, after checking them against the schema."""
    model = serving_model(spark, tables, requests)
    return model.transform(requests).select("request_id", F.col("probability").cast("double").alias("probability"))


def score_trip_requests(spark: SparkSession, tables: str) -> DataFrame:
    """A big-tip probability for every raw trip request."""
    return score_requests(spark, tables, read_table(spark, tables, P.REQUESTS))


def reload_model_and_score(spark: SparkSession, tables: str) -> DataFrame:
    """Score requests with a model as training returned it, and again after saving and reloading it.

    Both models run over the same rows in one plan, so each row carries both scores.
    """
    requests = read_table(spark, tables, P.REQUESTS)
    require_schema(requests, request_schema(spark, tables))
    fitted = transform_for(spark, tables)
    classifier = wide_deep().fit(assemble_inputs(read_store(spark, fitted.transformed(TRAIN))))
    in_memory = bundle(PipelineModel.load(fitted.transform), classifier, keep_label=False)
    target = f"{new_run_dir(spark, 'taxi-model-copy')}/serving_model"
    in_memory.write().overwrite().save(target)
    before = in_memory.transform(requests).withColumnRenamed("probability", "before")
    both = PipelineModel.load(target).transform(before).withColumnRenamed("probability", "after")
    return both.select("request_id", F.col("before").cast("double"), F.col("after").cast("double"))


def request_quality(scored: DataFrame, tips: DataFrame) -> DataFrame:
    """Scored requests whose tip is known: start hour, label and prediction, copies counted once."""
    settled = tips.select("request_id", "tips").dropDuplicates(["request_id"])
    return scored.join(settled, "request_id").select(
        "trip_start_hour", big_tip_label(F.col("tips"), F.col("fare")).alias("label"), F.col("probability").alias("prediction"))


def served_model_quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """How well the served scores matched the tips later paid, overall and per start hour.

    Metrics, curves and calibration are stored per slice.  Requests whose payment was never settled
    are left out before scoring.
    """
    requests, tips = read_table(spark, tables, P.REQUESTS), read_table(spark, tables, P.REQUEST_TIPS)
    model = serving_model(spark, tables, requests)
    matched = requests.dropDuplicates(["request_id"]).join(tips.select("request_id"), "request_id", "left_semi")
    slices = eval_slices(spark, request_quality(model.transform(matched), tips), new_run_dir(spark, "served-quality"))
    return slices.select("is_overall", "trip_start_hour", "example_count", "label_mean", "prediction_mean", "auc")


def assemble_model_inputs(spark: SparkSession, tables: str) -> DataFrame:
    """Dense values, one-hot indices and label of every transformed train row."""
    return assemble_inputs(read_store(spark, transform_for(spark, tables).transformed(TRAIN)))


def _transformed(spark: SparkSession, tables: str, split: str) -> DataFrame:
    return read_store(spark, transform_for(spark, tables).transformed(split))


def train_linear_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic regression on the assembled inputs; eval probabilities and labels."""
    pipeline = Pipeline(stages=[*linear_feature_stages(),
                                LogisticRegression(featuresCol="features", labelCol=f"{P.LABEL_KEY}_xf",
                                                   maxIter=100, regParam=0.001)])
    model = pipeline.fit(_transformed(spark, tables, TRAIN))
    scored = probability_of_one(model.transform(_transformed(spark, tables, EVAL)))
    return scored.select("probability", F.col(f"{P.LABEL_KEY}_xf").alias("label"))


def train_wide_deep_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train the joint model over shards (weights saved each round); eval probabilities."""
    folder = new_run_dir(spark, "taxi-wide-deep")
    fitted = transform_for(spark, tables)
    classifier = wide_deep(f"{folder}/checkpoints").fit(assemble_inputs(_transformed(spark, tables, TRAIN)))
    bundle(PipelineModel.load(fitted.transform), classifier, keep_label=False).write().overwrite().save(
        f"{folder}/serving_model")
    scored = classifier.transform(assemble_inputs(_transformed(spark, tables, EVAL)))
    return scored.select("probability", "label")


def warm_start_weights(model_folder: str) -> list[float]:
    """The classifier parameters of a saved serving or evaluation model, to start from."""
    model = PipelineModel.load(model_folder)
    return [float(w) for w in model.stages[-1].parameters()]


def resume_training_after_stop(spark: SparkSession, tables: str, stop_after: int = 2) -> DataFrame:
    """Train, stop after some rounds and resume from the latest saved round; also warm-start a
    short run from the saved model.  Eval probabilities of the resumed run, of an uninterrupted
    run with the same settings (they are equal), and of the warm-started run.
    """
    folder = new_run_dir(spark, "taxi-resume")
    train = assemble_inputs(_transformed(spark, tables, TRAIN))
    eval_inputs = assemble_inputs(_transformed(spark, tables, EVAL))
    wide_deep(f"{folder}/checkpoints", rounds=stop_after).fit(train)
    resumed = wide_deep(f"{folder}/checkpoints", resume=True).fit(train)
    straight = wide_deep(f"{folder}/straight").fit(train)
    warm = wide_deep(f"{folder}/warm", rounds=1,
                     initialWeights=warm_start_weights(model_for(spark, tables).serving)).fit(train)
    scored = resumed.transform(eval_inputs).withColumnRenamed("probability", "resumed")
    scored = straight.transform(scored).withColumnRenamed("probability", "uninterrupted")
    scored = warm.transform(scored).withColumnRenamed("probability", "warm_started")
    return scored.select("resumed", "uninterrupted", "warm_started", "label")


def custom_trainer(spark: SparkSession, tables: str, trainer: Trainer = RandomForestClassifier,
                   hyperparameters: Mapping[str, object] = FOREST_SETTINGS) -> DataFrame:
    """Eval probabilities of the caller's classifier, trained with the caller's hyperparameters."""
    label = f"{P.LABEL_KEY}_xf"
    model = train_with(trainer, hyperparameters, _transformed(spark, tables, TRAIN), linear_feature_stages(), label)
    scored = probability_of_one(model.transform(_transformed(spark, tables, EVAL)))
    return scored.select("probability", F.col(label).alias("label"))


def custom_preprocessing(spark: SparkSession, tables: str) -> DataFrame:
    """A user recipe mixing row expressions and fitted statistics, fit on train, applied to eval.

    The example recipe derives the fare per mile and the log trip duration with SQL, then
    standardises both with train constants and maps companies to train vocabulary ids.
    """
    recipe = Pipeline(stages=[
        SQLTransformer(statement=(
            "SELECT *, coalesce(fare, 0) / greatest(coalesce(trip_miles, 0), 0.1) AS fare_per_mile, "
            "ln(1 + greatest(coalesce(trip_seconds, 0), 0)) AS log_seconds FROM __THIS__")),
        ZScoreScaler(inputCols=["fare_per_mile", "log_seconds"]),
        TopKVocabulary(inputCols=["company"], topK=50, numOovBuckets=5),
    ])
    model = recipe.fit(raw_split(spark, tables, TRAIN))
    return model.transform(raw_split(spark, tables, EVAL)).select(
        "unique_key", "fare_per_mile", "log_seconds", "fare_per_mile_xf", "log_seconds_xf", "company_xf")


def training_batches_report(spark: SparkSession, tables: str, epochs: int = 2) -> DataFrame:
    """Shuffled, repeating batches of 40 transformed train rows, label apart from features."""
    rows = _transformed(spark, tables, TRAIN).withColumnRenamed(f"{P.LABEL_KEY}_xf", "label")
    return training_batches(rows, [c for c in rows.columns if c != "label"], batch_size=40, epochs=epochs, seed=3)


def mixed_up(rows: DataFrame, features: list[str], seed: int) -> DataFrame:
    """Every row once per feature, with that feature's value taken from another row at random.

    ``mixed`` names the feature.  Rows are put in random order, and for each feature every row passes
    its value on by a different number of places, so each value is used exactly once.
    """
    numbered = with_position(rows.withColumn("_order", F.xxhash64(F.lit(seed), *rows.columns)), ["_order", *rows.columns], "_place")
    total = numbered.count()
    shifts = F.create_map(*[F.lit(x) for i, c in enumerate(features) for x in (c, (i + 1) * total // (len(features) + 1) or 1)])
    each = F.explode(F.array(*map(F.lit, features))).alias("mixed")
    given = numbered.select("*", each).select(
        "mixed", ((F.col("_place") + shifts[F.col("mixed")]) % max(total, 1)).alias("_place"),
        F.struct(*[F.when(F.col("mixed") == c, F.col(c)).alias(c) for c in features]).alias("_given"))
    taken = numbered.select("*", each).join(given, ["mixed", "_place"])
    return taken.select("mixed", *[F.when(F.col("mixed") == c, F.col(f"_given.{c}")).otherwise(F.col(c)).alias(c) if c in features else F.col(c)
                                   for c in rows.columns])


def feature_importance_job(spark: SparkSession, tables: str, seed: int = 5) -> DataFrame:
    """How far the saved model's ROC area on eval falls when one raw feature's values are mixed up."""
    model = PipelineModel.load(model_for(spark, tables).serving)
    label = big_tip_label(F.col(P.LABEL_KEY), F.col("fare")).alias("label")
    rows = read_examples(spark, dataset_for(spark, tables), EVAL).select("*", label).drop(P.LABEL_KEY)
    features = [c for c in P.FEATURES if c != P.LABEL_KEY]
    versions = mixed_up(rows, features, seed).unionByName(rows.select(F.lit("").alias("mixed"), "*"))
    summary = E.sliced_summary(model.transform(versions), ["mixed"], None, "label", "probability")
    areas = {r["mixed"]: r["auc"] for r in E.auc_metrics(summary, ["mixed"]).collect()}
    return spark.createDataFrame([(c, areas.get(""), areas.get(c)) for c in features], "feature string, auc double, shuffled_auc double")
