"""Numbered versions of a table: a new one is written beside the current one, which readers keep until it is complete."""

from __future__ import annotations

from pyspark.sql import SparkSession


def finished_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete ``version=<n>`` folders below ``path``, in order."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [f.getPath() for f in fs.listStatus(root)] if fs.exists(root) else []
    named = [(f.getName().removeprefix("version="), f) for f in folders if f.getName().startswith("version=")]
    return sorted(int(n) for n, f in named if n.isdigit() and fs.exists(hadoop.Path(f, "_SUCCESS")))


def version_folder(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/version={version}"
