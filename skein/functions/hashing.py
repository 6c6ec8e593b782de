"""Repeatable per-key numbers for sampling and splitting.

A key's selection chance is the first 52 bits of the MD5 digest of its UTF-8 bytes, read as
an integer and divided by 2^52.  It is uniform on [0, 1), depends only on the key (never on
partitioning, order or run), and the same expression exists in most SQL engines, so samples
can be reproduced elsewhere.  A NULL key gives NULL, which every comparison rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def selection_chance(key: Column) -> Column:
    """Uniform number in [0, 1) from the MD5 of the key (13 hex digits over 2^52)."""
    return F.conv(F.substr(F.md5(key.cast("string")), F.lit(1), F.lit(13)), 16, 10).cast("long") / F.lit(TWO_POW_52)


def spare_bucket(token: Column, buckets: int) -> Column:
    """A bucket in [0, buckets) that depends only on the token's value (xxHash64)."""
    return F.pmod(F.xxhash64(token), F.lit(buckets)).cast("long")
