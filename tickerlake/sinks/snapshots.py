"""Landing writes for history snapshots and indicator files.

Snapshots are written as one Parquet (or CSV) dataset partitioned by
``snapshot`` (the minute stamp), ``kind`` and ``symbol``. Dynamic partition
overwrite makes a rerun of one minute replace exactly the snapshots it
produces and leave every other partition alone, so a retried or repeated
hourly run changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.times import FILE_STAMP_FORMAT

SNAPSHOT_PARTITIONS = ("snapshot", "kind", "symbol")


def _partitioned(df: DataFrame, partitions: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One task (and so one file) per output partition, rows sorted for readers."""
    return df.repartition(*partitions).sortWithinPartitions(*partitions, *order)


def write_parquet_snapshot(hist: DataFrame, root: str, order: Sequence[str] = ("ts_ms", "seq")) -> None:
    """Write history rows (``kind, symbol, snapshot_ts, seq, ts_ms, value``) as snapshots.

    A rerun of the same minute replaces only that minute's snapshots.
    """
    out = hist.withColumn("snapshot", F.date_format("snapshot_ts", FILE_STAMP_FORMAT))
    order = [c for c in order if c in out.columns]
    (
        _partitioned(out, SNAPSHOT_PARTITIONS, order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*SNAPSHOT_PARTITIONS)
        .parquet(root)
    )


def write_csv_snapshot(df: DataFrame, root: str, partitions: Sequence[str] = ("name",), order: Sequence[str] = ("ts_ms",)) -> None:
    """Write series as CSV with a header row, replacing only the partitions written."""
    order = [c for c in order if c in df.columns]
    (
        _partitioned(df, partitions, order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy(*partitions)
        .csv(root)
    )


def set_aside(rejects: DataFrame, root: str) -> None:
    """Keep rejected inputs (with ``snapshot_ts`` and ``reason``) in a quarantine dataset.

    Like the landed snapshots, a rerun of one minute replaces that minute's rejects.
    """
    out = rejects.withColumn("snapshot", F.date_format("snapshot_ts", FILE_STAMP_FORMAT))
    _partitioned(out, ("snapshot", "reason"), ()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot", "reason").parquet(root)
