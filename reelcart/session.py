"""Session construction and the shared work folder.

Jobs that write intermediate or final datasets put them under the folder
named by ``spark.checkpoint.dir``: on a cluster that is a shared file system
(HDFS, S3, ...) that every executor can reach. The folder is read from the
session; it is only set here when the caller asks for it (tests, local runs).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Text that does not match a date pattern becomes NULL rather than an
    # upgrade error, whatever the cluster's default parser policy.
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "reelcart",
    master: str | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and ANSI on.

    ``checkpoint_dir`` is applied only when the session has none yet, so a
    cluster-wide setting always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's checkpoint folder.

    A folder named only in the session configuration (set at runtime) is not
    yet known to the SparkContext; this hands it over. Returns the folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = work_dir(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the session's shared checkpoint folder.

    Each call returns a new path, so concurrent or repeated runs never write
    over one another.
    """
    base = _configured_checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write datasets need a "
                "shared folder that every executor can reach"
            )
        # Single-machine session without a configured folder: every task runs
        # on this machine, so a private temporary folder is shared by all.
        base = tempfile.mkdtemp(prefix="reelcart-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
        base = _configured_checkpoint_dir(spark) or base
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
