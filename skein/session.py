"""Session helpers: a recommended session, the shared work folder and shipping the package.

Jobs in this library write their outputs (example folders, statistics, fitted transforms,
models, evaluation tables) below one shared root.  On a cluster that root is the folder the
cluster names in ``spark.checkpoint.dir``; it must be storage every executor can reach
(HDFS, S3, GCS, a shared mount).  Only when no checkpoint folder is configured at all, as in
a local test session, a fresh folder is created and registered as the checkpoint folder.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "skein",
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, skew handling."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder set on the context).  Only when
    neither is set is a new local folder made and registered, which suits local runs only.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="skein-run-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _package_zip_bytes() -> bytes:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _dirs, files in os.walk(package_dir):
            if "__pycache__" in folder:
                continue
            for file_name in files:
                if file_name.endswith(".py") or file_name.endswith(".sql"):
                    full = os.path.join(folder, file_name)
                    archive.write(full, os.path.relpath(full, parent))
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application)."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    from skein.sources.stores import write_small_file

    target = f"{shared_root(spark)}/pyfiles-{uuid.uuid4().hex[:8]}/skein.zip"
    write_small_file(spark, target, _package_zip_bytes())
    sc.addPyFile(target)
    _SHIPPED.add(app)


_FINGERPRINT: list[str] = []


def code_fingerprint() -> str:
    """A digest of this package's source, so saved outputs of other code are never reused."""
    if not _FINGERPRINT:
        import hashlib

        digest = hashlib.sha1()
        package_dir = os.path.dirname(os.path.abspath(__file__))
        for folder, _dirs, files in sorted(os.walk(package_dir)):
            for file_name in sorted(files):
                if file_name.endswith((".py", ".sql")):
                    digest.update(file_name.encode("utf-8"))
                    with open(os.path.join(folder, file_name), "rb") as handle:
                        digest.update(handle.read())
        _FINGERPRINT.append(digest.hexdigest()[:12])
    return _FINGERPRINT[0]


def run_once(spark: SparkSession, name: str, key: tuple, build) -> str:
    """Reuse a completed job output keyed by ``key``, or build it.

    ``build(folder)`` writes everything below ``folder``; a completion marker is written last,
    so a run that stopped part-way is simply built again (each write replaces its own earlier
    attempt).  Later jobs read the saved artefacts of an earlier job this way, instead of
    recomputing them.  The key includes a digest of this package's code and the session's
    ``skein.run.tag`` setting, so a run can ask for outputs of its own.
    """
    import hashlib

    from skein.sources.stores import is_committed, save_document

    tag = spark.conf.get("skein.run.tag", "")
    digest = hashlib.sha1(repr((name, code_fingerprint(), tag) + tuple(key)).encode("utf-8")).hexdigest()[:16]
    folder = f"{shared_root(spark)}/{name}-{digest}"
    marker = f"{folder}/_complete"
    if is_committed(spark, marker):
        return folder
    build(folder)
    save_document(spark, {"name": name, "key": repr(key)}, marker)
    return folder
