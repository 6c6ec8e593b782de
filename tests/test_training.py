"""The joint classifier: gradients, learning, repeatability and resuming; the model inputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from skein.session import new_run_dir


def synthetic_inputs(spark, rows=3000):
    # Made-up rows for the test: the label follows the first one-hot group and a dense value.
    df = spark.range(rows).select(
        F.array((F.col("id") % 13 / 13.0).cast("float"), F.lit(0.5).cast("float"),
                F.sin(F.col("id")).cast("float")).alias("dense"),
        F.array(*[(F.lit(offset) + (F.col("id") * (i + 3)) % width).cast("long")
                  for i, (offset, width) in enumerate([(0, 1010), (1010, 1010), (2020, 10), (2030, 10), (2040, 10),
                                                       (2050, 10), (2060, 24), (2084, 31), (2115, 12)])]).alias("indices"),
        ((F.col("id") * 3) % 1010 % 2).cast("long").alias("label"))
    return df


def test_saves_follow_the_default_file_system(spark):
    from skein.sources.stores import newest_file, path_exists, read_small_file, write_small_file

    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    folder = new_run_dir(spark, "small-files").removeprefix("file:")
    # A mount of another scheme over the same folder: only Hadoop's client resolves it.
    conf.set("fs.viewfs.mounttable.default.link./shared", "file://" + folder)
    conf.set("fs.defaultFS", "viewfs:///")
    try:
        write_small_file(spark, "/shared/one/a.npz", b"first")
        write_small_file(spark, "/shared/one/b.npz", b"\x00\xff" * 9)
        assert read_small_file(spark, newest_file(spark, "/shared/one", "b.npz")) == b"\x00\xff" * 9
    finally:
        conf.set("fs.defaultFS", before or "file:///")
    assert path_exists(spark, f"file:{folder}/one/a.npz")
    assert newest_file(spark, f"file:{folder}/none", ".npz") is None
