"""Column-level operators: checked drops, validity filters and narrowing rows to examples."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
_FRACTIONAL = (T.DoubleType, T.FloatType)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, failing on a name the frame does not have (``df.drop`` ignores it)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"cannot drop unknown columns: {missing}")
    return df.drop(*names)


def all_positive(names: Sequence[str]) -> Column:
    """A filter that keeps rows whose named columns are all > 0; NULL fails it.

    Plain comparisons, so that the filter reaches the Parquet scan.
    """
    return reduce(lambda left, right: left & right, [F.col(name) > 0 for name in names])


def filter_valid_rows(df: DataFrame, range_column: str, low: int, high: int,
                      positive: Sequence[str]) -> DataFrame:
    """Keep rows with ``low <= range_column <= high`` and every ``positive`` column > 0."""
    return df.where(F.col(range_column).between(low, high) & all_positive(positive))


def example_type(data_type: T.DataType) -> T.DataType:
    """The example type a column narrows to: long, float or string, or a list of one of them.

    Raises ``TypeError`` for anything else (booleans, timestamps, decimals, dates, bytes,
    structs, maps), before any row is read.
    """
    if isinstance(data_type, _INTEGRAL):
        return T.LongType()
    if isinstance(data_type, _FRACTIONAL):
        return T.FloatType()
    if isinstance(data_type, T.StringType):
        return T.StringType()
    if isinstance(data_type, T.ArrayType) and not isinstance(data_type.elementType, T.ArrayType):
        return T.ArrayType(example_type(data_type.elementType), True)
    raise TypeError(f"unsupported example type: {data_type.simpleString()}")


def to_examples(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Narrow every column to an example type: integers to long, doubles to 32-bit float.

    NULL stays NULL and NaN stays NaN.  Columns in ``exclude`` pass through unchanged.  An
    unsupported type fails here, when the plan is built, not at the first row.
    """
    columns = []
    for field in df.schema.fields:
        if field.name in exclude:
            columns.append(F.col(field.name))
            continue
        target = example_type(field.dataType)
        columns.append(F.col(field.name).cast(target).alias(field.name))
    return df.select(*columns)


def feature_type_name(data_type: T.DataType, string_name: str = "STRING") -> str:
    """Profile type of a column: 'INT', 'FLOAT' or the given string name."""
    base = data_type.elementType if isinstance(data_type, T.ArrayType) else data_type
    if isinstance(base, _INTEGRAL):
        return "INT"
    if isinstance(base, _FRACTIONAL):
        return "FLOAT"
    if isinstance(base, T.StringType):
        return string_name
    raise TypeError(f"unsupported feature type: {data_type.simpleString()}")
