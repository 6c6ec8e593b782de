"""Scalar column functions: calendar parts, hashing, filling, labels and text rendering."""

from skein.functions.dates import date_parts, epoch_seconds, seconds_of, utc_hour, utc_month, utc_weekday
from skein.functions.hashing import selection_chance, spare_bucket
from skein.functions.text import (
    MOTHER_RACE_NAMES,
    csv_line,
    decode_codes,
    python_float_str,
    python_str,
    with_python_text,
)
from skein.functions.values import big_tip_label, fill_missing, fill_number, identity_bucket, ratio_label

__all__ = [
    "MOTHER_RACE_NAMES", "big_tip_label", "csv_line", "date_parts", "decode_codes", "epoch_seconds",
    "fill_missing", "fill_number", "identity_bucket", "python_float_str", "python_str", "ratio_label",
    "seconds_of", "selection_chance", "spare_bucket", "utc_hour", "utc_month", "utc_weekday", "with_python_text",
]
