"""Training with the caller's own estimator and hyperparameters.

A trainer is anything that makes an ``pyspark.ml`` estimator from keyword arguments: an estimator
class such as ``LinearRegression``, or a function that builds a whole ``Pipeline``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Trainer = Callable[..., Estimator]
# Tree models keep one number per feature and row, about 9 kB a row for wide one-hot vectors.
ROWS_PER_PARTITION = 1 << 14


def in_fixed_order(rows: DataFrame, least: int = 8) -> DataFrame:
    """The rows placed and ordered by their own values, in a number of partitions that follows theirs.

    Estimators that draw random numbers per partition then see the same rows in the same places,
    however the input is partitioned.
    """
    partitions = max(least, -(-rows.count() // ROWS_PER_PARTITION))
    keyed = rows.withColumn("_place", F.xxhash64(*rows.columns))
    return keyed.repartition(partitions, "_place").sortWithinPartitions("_place").drop("_place")


def train_with(trainer: Trainer, hyperparameters: Mapping[str, object], rows: DataFrame, prepare: Sequence[Estimator | Transformer],
               label: str, features: str = "features") -> PipelineModel:
    """Fit ``prepare`` and the caller's estimator on ``rows`` as one pipeline.

    ``prepare`` turns raw rows into the vector column ``features``.  The trainer is called with the
    hyperparameters and with ``featuresCol`` and ``labelCol``; one that it does not know is an
    error before any row is read.  The fitted pipeline takes raw rows.
    """
    estimator = trainer(**hyperparameters, featuresCol=features, labelCol=label)
    return Pipeline(stages=[*prepare, estimator]).fit(in_fixed_order(rows))


def regression_errors(scored: DataFrame, label: str, constant: float, by: Sequence[str], prediction: str = "prediction") -> DataFrame:
    """Per group: rows, and the root mean squared error of ``constant`` and of the predictions.

    Errors have nine decimals; beyond these they depend on the order in which sums are added up.
    """
    def error(value) -> F.Column:
        return F.round(F.sqrt(F.avg((value - F.col(label)) * (value - F.col(label)))), 9)

    return scored.groupBy(*by).agg(F.count("*").alias("example_count"), error(F.lit(constant)).alias("constant_rmse"),
                                   error(F.col(prediction)).alias("rmse"))
