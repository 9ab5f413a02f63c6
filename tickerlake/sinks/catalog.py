"""The stored series catalog: a folder of versions, of which the newest finished one counts.

New series are appended to the current version. A change that also takes rows
away is written whole as the next version, so readers see the old catalog until
the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.session import checkpoint_root
from tickerlake.sinks.versions import finished_versions, version_folder

CATALOG_SCHEMA = "key string, metric string, symbol string, labels map<string,string>"
CATALOG_COLUMNS = [c.split()[0] for c in CATALOG_SCHEMA.split(", ")]


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The registered series; an absent catalog reads as empty."""
    versions = finished_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return spark.read.schema(CATALOG_SCHEMA).parquet(version_folder(path, versions[-1]))


def register_series(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append new catalog rows, skipping keys already registered; running twice adds nothing."""
    checkpoint_root(spark)
    existing = read_catalog(spark, path).select("key")
    fresh = rows.select(*CATALOG_COLUMNS).join(existing, "key", "left_anti").checkpoint(eager=True)
    fresh.write.mode("append").parquet(version_folder(path, max(finished_versions(spark, path), default=0)))
    return fresh


def rewrite_catalog(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Put ``rows`` in place of the registered series."""
    version = max(finished_versions(spark, path), default=-1) + 1
    rows.select(*CATALOG_COLUMNS).write.mode("overwrite").parquet(version_folder(path, version))
    return read_catalog(spark, path)
