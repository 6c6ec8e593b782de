"""Feature schemas: inference from statistics, string domains, and conformance checks.

A schema records, per feature, its type ('INT', 'FLOAT' or 'BYTES'), whether it is required
(present in every training row), whether it holds a single value, and, for low-cardinality
text features, its domain.  It is inferred once from training statistics and then governs
evaluation and scoring data.  It is small (one entry per feature, at most ``domain_limit``
values per domain), so it is the one thing these jobs bring to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators.columns import example_type, feature_type_name
from skein.operators.profile import presence, string_summary, string_value_counts

DOMAIN_LIMIT = 100
_SCHEMA_TYPES = {"INT": "INT", "FLOAT": "FLOAT", "STRING": "BYTES"}


class SchemaViolation(ValueError):
    """Rows break the feature schema (a required feature is missing or a type is wrong)."""


@dataclass
class FeatureSpec:
    name: str
    type: str
    required: bool
    single_valued: bool = True
    domain: str | None = None
    values: list[str] = field(default_factory=list)
    length: int | None = None


@dataclass
class FeatureSchema:
    features: list[FeatureSpec]

    def to_json(self) -> str:
        return json.dumps({"features": [asdict(f) for f in self.features]}, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> FeatureSchema:
        data = json.loads(text)
        return FeatureSchema([FeatureSpec(**f) for f in data["features"]])

    def names(self) -> list[str]:
        return [f.name for f in self.features]

    def get(self, name: str) -> FeatureSpec:
        for spec in self.features:
            if spec.name == name:
                return spec
        raise KeyError(name)

    def without(self, names: Sequence[str]) -> FeatureSchema:
        return FeatureSchema([f for f in self.features if f.name not in names])

    def spark_type(self, name: str) -> T.DataType:
        kind = self.get(name).type
        base = {"INT": T.LongType(), "FLOAT": T.FloatType(), "BYTES": T.StringType()}[kind]
        return base if self.get(name).single_valued else T.ArrayType(base, True)


def schema_type_name(data_type: T.DataType) -> str:
    """'INT', 'FLOAT' or 'BYTES' for a column's example type."""
    return _SCHEMA_TYPES[feature_type_name(example_type(data_type))]


def infer_schema_table(df: DataFrame, features: Sequence[str], domain_limit: int = DOMAIN_LIMIT) -> DataFrame:
    """One row per feature: type, required, single_valued, and domain (its name when the text
    feature has at most ``domain_limit`` distinct present values, else NULL)."""
    present = presence(df, features)
    strings = [c for c in features if schema_type_name(df.schema[c].dataType) == "BYTES"]
    types = F.create_map(*[x for c in features for x in (F.lit(c), F.lit(schema_type_name(df.schema[c].dataType)))])
    lists = [c for c in features if isinstance(df.schema[c].dataType, T.ArrayType)]
    table = present.select(
        "feature",
        types[F.col("feature")].alias("type"),
        (F.col("num_missing") == 0).alias("required"),
        (~F.col("feature").isin(lists) if lists else F.lit(True)).alias("single_valued"),
    )
    if strings:
        unique = string_summary(string_value_counts(df, strings)).select("feature", "unique")
        table = table.join(unique, on="feature", how="left")
        domain = F.when((F.col("type") == "BYTES") & (F.coalesce(F.col("unique"), F.lit(0)) <= domain_limit),
                        F.col("feature"))
        table = table.withColumn("domain", domain).drop("unique")
    else:
        table = table.withColumn("domain", F.lit(None).cast("string"))
    return table


def infer_domains(df: DataFrame, features: Sequence[str], domain_limit: int = DOMAIN_LIMIT) -> DataFrame:
    """``(feature, value)`` for each text feature with at most ``domain_limit`` distinct values.

    The per-feature distinct counts are small (one row per feature), so the cut is a
    broadcast semi join against the value counts.
    """
    counts = string_value_counts(df, features)
    small = string_summary(counts).where(F.col("unique") <= domain_limit).select("feature")
    return counts.join(F.broadcast(small), on="feature", how="left_semi").select("feature", "value")


def infer_schema(df: DataFrame, features: Sequence[str], domain_limit: int = DOMAIN_LIMIT) -> FeatureSchema:
    """Infer and collect the (small) schema of ``features``."""
    table = {r["feature"]: r for r in infer_schema_table(df, features, domain_limit).collect()}
    domains: dict[str, list[str]] = {}
    strings = [c for c in features if table[c]["domain"] is not None]
    if strings:
        for r in infer_domains(df, strings, domain_limit).collect():
            domains.setdefault(r["feature"], []).append(r["value"])
    specs = []
    for name in features:
        row = table[name]
        specs.append(FeatureSpec(name=name, type=row["type"], required=bool(row["required"]),
                                 single_valued=bool(row["single_valued"]), domain=row["domain"],
                                 values=sorted(domains.get(name, []))))
    return FeatureSchema(specs)


def schema_from_statistics(examples: T.StructType, statistics: DataFrame, counts: DataFrame,
                           domain_limit: int = DOMAIN_LIMIT) -> FeatureSchema:
    """The schema of the features that ``statistics`` describe, without reading their rows again.

    ``statistics`` come from ``example_statistics`` and ``counts`` from ``string_value_counts``, both for
    one group.  A list feature that holds the same number of values in every row has this length.
    """
    rows = {r["feature"]: r for r in statistics.collect()}
    specs = []
    for column in examples.fields:
        seen, kind = rows.get(column.name), schema_type_name(column.dataType)
        single = not isinstance(column.dataType, T.ArrayType)
        fixed = not single and seen is not None and seen["min_values"] and seen["min_values"] == seen["max_values"]
        domain = kind == "BYTES" and (seen is None or seen["unique"] <= domain_limit)
        specs.append(FeatureSpec(name=column.name, type=kind, required=seen is None or seen["num_missing"] == 0, single_valued=single,
                                 domain=column.name if domain else None, length=seen["min_values"] if fixed else None))
    with_domain = [s.name for s in specs if s.domain]
    values: dict[str, list[str]] = {}
    for r in counts.where(F.col("feature").isin(with_domain)).select("feature", "value").collect() if with_domain else []:
        values.setdefault(r["feature"], []).append(r["value"])
    for spec in specs:
        spec.values = sorted(values.get(spec.name, []))
    return FeatureSchema(specs)


def schema_table(spark: SparkSession, schema: FeatureSchema) -> DataFrame:
    """The schema as a DataFrame (feature, type, required, single_valued, domain)."""
    rows = [(f.name, f.type, f.required, f.single_valued, f.domain) for f in schema.features]
    return spark.createDataFrame(
        rows, "feature string, type string, required boolean, single_valued boolean, domain string")


def conformance_report(df: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Per schema feature: type, required and the number of violating rows.

    A row violates a required feature when the value is NULL, and a feature of fixed length when a
    list has another number of values.  A column whose type differs
    from the schema's (or that is absent) makes every row a violation.  Values outside a
    string domain are not violations; NaN is a value.  One aggregation checks every feature.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    names = []
    for i, spec in enumerate(schema.features):
        names.append(spec.name)
        if spec.name not in df.columns:
            aggs.append(F.lit(None).cast("long").alias(f"_v{i}"))
            continue
        if not _fits(df, spec):
            aggs.append(F.lit(None).cast("long").alias(f"_v{i}"))
            continue
        bad = _breaks(spec)
        aggs.append(F.count_if(bad).alias(f"_v{i}"))
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(spec.name).alias("feature"), F.lit(spec.type).alias("type"),
                 F.lit(spec.required).alias("required"),
                 F.coalesce(F.col(f"_v{i}"), F.col("_rows")).cast("long").alias("violations"))
        for i, spec in enumerate(schema.features)
    ]
    return wide.select(F.inline(F.array(*structs)))


def require_schema(df: DataFrame, schema: FeatureSchema) -> None:
    """Raise ``SchemaViolation``, naming features and counts, if any row of ``df`` breaks the schema.

    The check is its own aggregation that runs before anything is written: a check inside a
    projection would be dropped by the optimizer wherever the column is unused.
    """
    report = conformance_report(df, schema).where(F.col("violations") > 0).collect()
    if report:
        details = ", ".join(f"{r['feature']}: {r['violations']}" for r in report)
        raise SchemaViolation(f"rows break the feature schema ({details})")


def guarded(df: DataFrame, schema: FeatureSchema, column: str) -> DataFrame:
    """``df`` whose ``column`` cannot be computed for a row that breaks the schema.

    For streams, which cannot be counted beforehand: a batch with such a row fails before any of it
    is published.  ``column`` must be one that is written.  Wrong types raise at once.
    """
    for spec in schema.features:
        if spec.name not in df.columns or not _fits(df, spec):
            raise SchemaViolation(f"rows break the feature schema ({spec.name}: missing or not of type {spec.type})")
    broken = F.concat_ws(", ", *[F.when(_breaks(spec), F.lit(spec.name)) for spec in schema.features])
    message = F.concat(F.lit("rows break the feature schema ("), broken, F.lit(")"))
    return df.withColumn(column, F.when(broken == "", F.col(column)).otherwise(F.raise_error(message)))


def _breaks(spec: FeatureSpec) -> F.Column:
    """Whether a row breaks what the schema says about one feature, its type apart."""
    missing = F.col(spec.name).isNull() if spec.required else F.lit(False)
    if spec.length is None:
        return missing
    return missing | F.coalesce(F.size(spec.name) != spec.length, F.lit(False))


def _fits(df: DataFrame, spec: FeatureSpec) -> bool:
    data_type = df.schema[spec.name].dataType
    return schema_type_name(data_type) == spec.type and isinstance(data_type, T.ArrayType) != spec.single_valued


def enforce_schema(df: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Check ``df`` against ``schema`` and return it with the schema's columns and types."""
    require_schema(df, schema)
    return df.select(*[F.col(spec.name).cast(schema.spark_type(spec.name)).alias(spec.name)
                       for spec in schema.features], *[c for c in df.columns if c not in schema.names()])
