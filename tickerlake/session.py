"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every wall-clock string in the data (file-name minutes, scrape times) is
    UTC, and timestamp parsing and formatting follow the session zone, so the
    zone is set before a plan is built.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor and
    the Spark driver can reach. When the setting is absent (local runs and
    tests), the context's own checkpoint folder is used, or else a new one
    under the system temporary directory for the rest of the session.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root or f"{tempfile.gettempdir()}/tickerlake-ckpt-{uuid.uuid4().hex[:12]}")
    return (root or context.getCheckpointDir()).rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "tickerlake", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (tests and examples)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, for stages whose cost is CPU rather than bytes.

    Window stages over a few megabytes of rows can still be heavy; adaptive
    execution would coalesce such a shuffle into a couple of tasks. A
    repartition with an explicit count keeps every core busy, and on a
    cluster the setting is sized for the data.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
