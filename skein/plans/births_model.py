"""The births model job: predict a child's weight with the caller's own trainer.

The model is fitted on the train years and judged on the later ones.  The saved pipeline decodes,
fills and encodes raw birth records itself, so scoring needs nothing else.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import MOTHER_RACE_NAMES, UNKNOWN_NAME
from skein.operators.evaluation import export_metrics
from skein.operators.sampling import TRAIN
from skein.operators.trainers import Trainer, regression_errors, train_with
from skein.plans.births import MODEL_COLUMNS, births_table, valid_split_records
from skein.session import new_run_dir
from skein.sources.stores import read_store, write_table

LABEL = "weight_pounds"
NUMBERS = ["mother_age", "plurality", "gestation_weeks"]
CATEGORIES = ["sex", "race"]
LINEAR_SETTINGS = MappingProxyType({"maxIter": 50, "solver": "l-bfgs", "regParam": 0.0})


def raw_record_stages() -> list:
    """Stages from raw birth records to one vector; a missing sex or an unlisted race is a category of its own."""
    race = " ".join(f"WHEN {code} THEN '{name}'" for code, name in MOTHER_RACE_NAMES.items())
    numbers = ", ".join(f"CAST({c} AS DOUBLE) AS {c}_value" for c in NUMBERS)
    decoded = (f"SELECT *, coalesce(CAST(is_male AS STRING), 'missing') AS sex, "
               f"CASE mother_race {race} ELSE '{UNKNOWN_NAME}' END AS race, {numbers} FROM __THIS__")
    values, filled = [f"{c}_value" for c in NUMBERS], [f"{c}_filled" for c in NUMBERS]
    ids, encoded = [f"{c}_id" for c in CATEGORIES], [f"{c}_vector" for c in CATEGORIES]
    return [
        SQLTransformer(statement=decoded),
        Imputer(inputCols=values, outputCols=filled),
        StringIndexer(inputCols=CATEGORIES, outputCols=ids, handleInvalid="keep"),
        OneHotEncoder(inputCols=ids, outputCols=encoded),
        VectorAssembler(inputCols=[*filled, *encoded], outputCol="features"),
    ]


def run_births_model(births: DataFrame, folder: str, trainer: Trainer, hyperparameters: Mapping[str, object]) -> DataFrame:
    """Fit on the train years, save the model, and store its errors on every split's years."""
    records = valid_split_records(births).where(~F.isnan(LABEL)).select("split", *MODEL_COLUMNS)
    train = records.where(F.col("split") == TRAIN).drop("split")
    model = train_with(trainer, hyperparameters, train, raw_record_stages(), LABEL)
    model.write().overwrite().save(f"{folder}/model")
    mean = train.agg(F.avg(LABEL)).first()[0]
    errors = regression_errors(PipelineModel.load(f"{folder}/model").transform(records), LABEL, mean, ["split"])
    write_table(errors, f"{folder}/evaluation")
    stored = read_store(births.sparkSession, f"{folder}/evaluation")
    write_table(export_metrics(stored, ["split"]), f"{folder}/metrics")
    return stored


def births_model_job(spark: SparkSession, tables: str, trainer: Trainer = LinearRegression,
                     hyperparameters: Mapping[str, object] = LINEAR_SETTINGS) -> DataFrame:
    """Errors of the caller's model, and of always predicting the mean, on each split of the birth records."""
    return run_births_model(births_table(spark, tables), new_run_dir(spark, "births-model"), trainer, hyperparameters)
