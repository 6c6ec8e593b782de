"""Missing-value filling, the big-tip label and identity category ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Share of the fare a tip must exceed for a trip to count as a big-tip trip.
BIG_TIP_FRACTION = 0.2


def fill_missing(x: Column, data_type: T.DataType) -> Column:
    """NULL becomes the type's default: '' for text, 0 for numbers.

    A list holding at most one value becomes that value (an empty or NULL list gives the
    default), so single-valued list features turn into scalars.
    """
    if isinstance(data_type, T.ArrayType):
        element = data_type.elementType
        return fill_missing(F.try_element_at(x, F.lit(1)), element)
    if isinstance(data_type, T.StringType):
        return F.coalesce(x, F.lit(""))
    return F.coalesce(x, F.lit(0).cast(data_type))


def fill_number(x: Column, data_type: T.DataType | None = None) -> Column:
    """NULL and NaN become 0, for numbers that feed a fitted statistic."""
    if data_type is not None and isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.coalesce(x, F.lit(0).cast(data_type))
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0).cast(data_type or T.DoubleType())).otherwise(x)


def ratio_label(numerator: Column, denominator: Column, fraction: float = BIG_TIP_FRACTION) -> Column:
    """1 when numerator > denominator * fraction in 32-bit float after filling NULL with 0.

    NaN in either input gives 0 (Spark orders NaN above every number, so it needs a guard).
    The constant is narrowed too, since float * double would widen the product to double.
    """
    num = F.coalesce(numerator.cast("float"), F.lit(0.0).cast("float"))
    den = F.coalesce(denominator.cast("float"), F.lit(0.0).cast("float"))
    product = den * F.lit(fraction).cast("float")
    return F.when(F.isnan(num) | F.isnan(den), F.lit(0)).otherwise((num > product).cast("long")).cast("long")


def big_tip_label(tips: Column, fare: Column) -> Column:
    """The classifier's target: the tip exceeds 20% of the fare."""
    return ratio_label(tips, fare, BIG_TIP_FRACTION)


def identity_bucket(x: Column, num_buckets: int, default: int = 0) -> Column:
    """Use an integer as a category id; outside [0, num_buckets) it becomes ``default``."""
    value = x.cast("long")
    return F.when((value >= 0) & (value < num_buckets), value).otherwise(F.lit(default).cast("long")).cast("long")
