"""Fitted feature transforms as ``pyspark.ml`` stages.

Each estimator fits all of its columns in one aggregation and yields a model that is a
plain projection (or a broadcast lookup) with the fitted constants as literals, so applying
it needs no further pass over the data and stays in generated code.  Models persist with
``DefaultParamsWritable``: their constants (means, deviations, at most ``top_k`` tokens per
column, at most ``num_buckets - 1`` boundaries per column) are small by construction.

Filling comes before fitting: NULL and NaN numbers count as 0 and NULL text as ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.hashing import spare_bucket
from skein.functions.values import big_tip_label, fill_missing, fill_number
from skein.operators.quantiles import approx_quantiles, decile_probs, exact_quantiles


def _filled_number(df: DataFrame, name: str) -> Column:
    return fill_number(F.col(name), df.schema[name].dataType).cast("double")


def _filled_text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


class _ColumnsParams(HasInputCols, HasOutputCols):
    def _pairs(self) -> list[tuple[str, str]]:
        inputs = self.getInputCols()
        outputs = self.getOrDefault(self.outputCols) if self.isDefined(self.outputCols) else None
        outputs = outputs or [f"{c}_xf" for c in inputs]
        return list(zip(inputs, outputs))


# ---------------------------------------------------------------- z-scores


class ZScoreModel(Model, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """(filled x - mean) / population std as 32-bit float; only centred when std is 0."""

    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population standard deviations", TypeConverters.toListFloat)
    counts = Param(Params._dummy(), "counts", "rows seen per column", TypeConverters.toListInt)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, means=None, stds=None, counts=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means, stds = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        columns = {}
        for (source, target), mean, std in zip(self._pairs(), means, stds):
            centred = _filled_number(dataset, source) - F.lit(float(mean))
            scaled = centred / F.lit(float(std)) if std != 0 else centred
            columns[target] = scaled.cast("float")
        return dataset.withColumns(columns)


class ZScoreScaler(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits mean and population standard deviation of every input column in one pass."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ZScoreModel:
        pairs = self._pairs()
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, (source, _t) in enumerate(pairs):
            x = _filled_number(dataset, source)
            aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}")]
        row = dataset.agg(*aggs).collect()[0]
        means = [float(row[f"_m{i}"]) if row[f"_m{i}"] is not None else 0.0 for i in range(len(pairs))]
        stds = [float(row[f"_s{i}"]) if row[f"_s{i}"] is not None else 0.0 for i in range(len(pairs))]
        return ZScoreModel(inputCols=[s for s, _ in pairs], outputCols=[t for _, t in pairs],
                           means=means, stds=stds, counts=[int(row["_n"])] * len(pairs))


# ---------------------------------------------------------------- vocabularies


class VocabularyModel(Model, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Token -> id; any other token (including '') -> size + hash bucket in [0, num_oov)."""

    vocabularies = Param(Params._dummy(), "vocabularies", "tokens per column, in id order")
    tokenCounts = Param(Params._dummy(), "tokenCounts", "train count of each kept token")
    numOovBuckets = Param(Params._dummy(), "numOovBuckets", "spare ids for unseen tokens", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, vocabularies=None, tokenCounts=None, numOovBuckets=10):
        super().__init__()
        self._set(**self._input_kwargs)

    def vocabulary_table(self, spark, position: int) -> DataFrame:
        tokens = self.getOrDefault(self.vocabularies)[position]
        return spark.createDataFrame([(t, i) for i, t in enumerate(tokens)], "_token string, _id long")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spark = dataset.sparkSession
        oov = self.getOrDefault(self.numOovBuckets)
        result = dataset
        for position, (source, target) in enumerate(self._pairs()):
            size = len(self.getOrDefault(self.vocabularies)[position])
            token_col = f"_tok{position}"
            table = self.vocabulary_table(spark, position).withColumnRenamed("_token", token_col) \
                .withColumnRenamed("_id", f"_id{position}")
            result = result.withColumn(token_col, _filled_text(source)).join(F.broadcast(table), on=token_col, how="left")
            ids = F.coalesce(F.col(f"_id{position}"), F.lit(size).cast("long") + spare_bucket(F.col(token_col), oov))
            result = result.withColumn(target, ids.cast("long")).drop(token_col, f"_id{position}")
        return result


def vocabulary_counts(dataset: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(feature, token, count)`` of filled tokens, without '' and tokens with a line break."""
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), _filled_text(c).alias("token")) for c in columns])
    tokens = dataset.select(F.inline(entries))
    tokens = tokens.where((F.col("token") != "") & ~F.col("token").rlike("[\\n\\r]"))
    return tokens.groupBy("feature", "token").agg(F.count(F.lit(1)).alias("count"))


def top_tokens(counts: DataFrame, top_k: int) -> DataFrame:
    """The ``top_k`` tokens per feature by count, ties by token descending; ids from 0."""
    window = Window.partitionBy("feature").orderBy(F.desc("count"), F.desc("token"))
    ranked = counts.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= top_k)
    return ranked.withColumn("id", (F.col("rank") - 1).cast("long")).drop("rank")


class TopKVocabulary(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the ``topK`` most frequent tokens of every input column in one aggregation."""

    topK = Param(Params._dummy(), "topK", "vocabulary size limit", TypeConverters.toInt)
    numOovBuckets = Param(Params._dummy(), "numOovBuckets", "spare ids for unseen tokens", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, topK=1000, numOovBuckets=10):
        super().__init__()
        self._setDefault(topK=1000, numOovBuckets=10)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> VocabularyModel:
        pairs = self._pairs()
        sources = [s for s, _ in pairs]
        top = top_tokens(vocabulary_counts(dataset, sources), self.getOrDefault(self.topK)).collect()
        by_feature: dict[str, list[tuple[int, str, int]]] = {s: [] for s in sources}
        for r in top:
            by_feature[r["feature"]].append((r["id"], r["token"], r["count"]))
        vocabularies, counts = [], []
        for s in sources:
            ordered = sorted(by_feature[s])
            vocabularies.append([t for _, t, _ in ordered])
            counts.append([c for _, _, c in ordered])
        return VocabularyModel(inputCols=sources, outputCols=[t for _, t in pairs], vocabularies=vocabularies,
                               tokenCounts=counts, numOovBuckets=self.getOrDefault(self.numOovBuckets))


# ---------------------------------------------------------------- quantile buckets


class BucketModel(Model, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Bucket id = number of boundaries <= filled x (left-closed buckets)."""

    boundaries = Param(Params._dummy(), "boundaries", "ascending distinct boundaries per column")

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, boundaries=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = {}
        for (source, target), cuts in zip(self._pairs(), self.getOrDefault(self.boundaries)):
            x = _filled_number(dataset, source)
            bucket = F.lit(0).cast("long")
            for cut in cuts:
                bucket = bucket + (x >= F.lit(float(cut))).cast("long")
            columns[target] = bucket
        return dataset.withColumns(columns)


def fit_boundaries(dataset: DataFrame, columns: Sequence[str], num_buckets: int = 10, exact: bool = True,
                   accuracy: int = 10000) -> DataFrame:
    """``(feature, position, boundary)``: distinct ascending lower quantiles k/num_buckets of the
    filled values (NULL and NaN as 0), computed for every column in one pass."""
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), _filled_number(dataset, c).alias("value"))
                        for c in columns])
    values = dataset.select(F.inline(entries))
    probs = decile_probs(num_buckets)
    if exact:
        q = exact_quantiles(values, ["feature"], "value", probs)
    else:
        q = approx_quantiles(values, ["feature"], "value", [k / n for k, n in probs], accuracy)
    distinct = q.select("feature", F.col("value").alias("boundary")).distinct()
    window = Window.partitionBy("feature").orderBy("boundary")
    return distinct.withColumn("position", (F.row_number().over(window) - 1).cast("long")) \
        .select("feature", "position", "boundary")


class QuantileBucketizer(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits up to ``numBuckets - 1`` boundaries per column; duplicates collapse."""

    numBuckets = Param(Params._dummy(), "numBuckets", "number of buckets", TypeConverters.toInt)
    exact = Param(Params._dummy(), "exact", "exact quantiles instead of the sketch", TypeConverters.toBoolean)
    accuracy = Param(Params._dummy(), "accuracy", "sketch accuracy", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, numBuckets=10, exact=True, accuracy=10000):
        super().__init__()
        self._setDefault(numBuckets=10, exact=True, accuracy=10000)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> BucketModel:
        pairs = self._pairs()
        sources = [s for s, _ in pairs]
        rows = fit_boundaries(dataset, sources, self.getOrDefault(self.numBuckets), self.getOrDefault(self.exact),
                              self.getOrDefault(self.accuracy)).collect()
        cuts: dict[str, list[tuple[int, float]]] = {s: [] for s in sources}
        for r in rows:
            cuts[r["feature"]].append((r["position"], float(r["boundary"])))
        return BucketModel(inputCols=sources, outputCols=[t for _, t in pairs],
                           boundaries=[[b for _, b in sorted(cuts[s])] for s in sources])


# ---------------------------------------------------------------- row transforms


class FillCategories(Transformer, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Missing categorical values become 0 (integers) or '' (text)."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = {}
        for source, target in self._pairs():
            data_type = dataset.schema[source].dataType
            filled = fill_missing(F.col(source), data_type)
            if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
                filled = filled.cast("long")
            columns[target] = filled
        return dataset.withColumns(columns)


class BigTipLabeler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the big-tip label from the tip and fare columns (float32 comparison, NaN gives 0)."""

    tipsCol = Param(Params._dummy(), "tipsCol", "tip column", TypeConverters.toString)
    fareCol = Param(Params._dummy(), "fareCol", "fare column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "output label column", TypeConverters.toString)

    @keyword_only
    def __init__(self, tipsCol="tips", fareCol="fare", labelCol="tips_xf"):
        super().__init__()
        self._setDefault(tipsCol="tips", fareCol="fare", labelCol="tips_xf")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.getOrDefault(self.tipsCol) not in dataset.columns:
            return dataset
        label = big_tip_label(F.col(self.getOrDefault(self.tipsCol)), F.col(self.getOrDefault(self.fareCol)))
        return dataset.withColumn(self.getOrDefault(self.labelCol), label)


def fitted_constants(spark, stages: Sequence) -> DataFrame:
    """Every fitted constant of the given models as ``(feature, kind, position, number, text)``."""
    rows = []
    for stage in stages:
        if isinstance(stage, ZScoreModel):
            for name, mean, std in zip(stage.getInputCols(), stage.getOrDefault(stage.means),
                                       stage.getOrDefault(stage.stds)):
                rows.append((name, "mean", None, float(mean), None))
                rows.append((name, "std_dev", None, float(std), None))
        elif isinstance(stage, VocabularyModel):
            for name, tokens in zip(stage.getInputCols(), stage.getOrDefault(stage.vocabularies)):
                rows.extend((name, "token", i, None, t) for i, t in enumerate(tokens))
        elif isinstance(stage, BucketModel):
            for name, cuts in zip(stage.getInputCols(), stage.getOrDefault(stage.boundaries)):
                rows.extend((name, "boundary", i, float(b), None) for i, b in enumerate(cuts))
    return spark.createDataFrame(rows, "feature string, kind string, position long, number double, text string")
