"""Session settings and shared-folder helpers used by every job."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (timestamps are zone-free),
# adaptive execution for runtime broadcast conversion, partition coalescing
# and skew-join splitting (one customer or product may hold a large share of
# all orders), and ANSI mode so bad casts fail loudly unless try_* is used.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


_SHIPPED_APPS: set[str] = set()
#: Folders made for local sessions that name none, by application.
_LOCAL_FOLDERS: dict[str, str] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas UDFs), once per application.

    The package folder is zipped on the driver and handed to ``addPyFile``,
    which distributes it to every executor.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Remote (Spark Connect) sessions ship code with addArtifacts instead.
        return
    app = sc.applicationId
    if app in _SHIPPED_APPS:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="feedmart-pkg-"), "feedmart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED_APPS.add(app)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library assumes to an existing session and ship the package."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def build_session(app_name: str = "feedmart", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions).
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it. When the
    setting is absent (a local session, as in tests) a fresh folder is made
    once per application.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if not configured and sc is not None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        if sc.applicationId not in _LOCAL_FOLDERS:
            _LOCAL_FOLDERS[sc.applicationId] = tempfile.mkdtemp(prefix="feedmart-")
        configured = _LOCAL_FOLDERS[sc.applicationId]
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(configured, "rdd-checkpoints"))
    return configured


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder, for one run's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
