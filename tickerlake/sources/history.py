"""History snapshots: landed price and volume files as one typed table.

Each hourly run lands, per asset, a price and a volume snapshot directory
named ``<kind>_<days>_days_<SYMBOL>_<yyyy-MM-dd_HH-mm>.parquet`` holding one
or more part files. The landed rows arrive as ``snapshot_points`` (every row
with its file path and modification time), or can be read straight from
storage with :func:`read_parquet_snapshots`. Kind, days, symbol and the
snapshot minute exist only in the directory name and become columns here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.naming import dir_name, original_path, parent_dir, with_history_identity
from tickerlake.functions.numbers import millis_to_seconds
from tickerlake.session import ensure_utc, shuffle_partitions

SNAPSHOT_ID = ("kind", "days", "symbol", "snapshot_ts")


def read_parquet_snapshots(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read landed snapshot directories into the ``snapshot_points`` shape.

    One multi-path scan; the file path and modification time come from the
    hidden ``_metadata`` column, so no listing runs on the Spark driver beyond
    Spark's own.
    """
    ensure_utc(spark)
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    for c in ("price", "volume"):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    return df.select(
        original_path("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("timestamp").cast("bigint").alias("timestamp"),
        F.col("price").cast("double").alias("price"),
        F.col("volume").cast("double").alias("volume"),
    )


def read_csv_snapshots(spark: SparkSession, paths: Sequence[str], schema: str = "timestamp bigint, price double, volume double") -> DataFrame:
    """Read CSV snapshot files (header row) into the ``snapshot_points`` shape."""
    ensure_utc(spark)
    df = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(list(paths))
    for c in ("price", "volume"):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    return df.select(
        original_path("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("timestamp").cast("bigint").alias("timestamp"),
        F.col("price").cast("double").alias("price"),
        F.col("volume").cast("double").alias("volume"),
    )


def list_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its modification time, grouped into snapshot directories.

    Uses the ``binaryFile`` source selecting only path and modification time,
    so file contents are never read. Returns ``dir_path, name, part_files,
    modified``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", F.col("modificationTime").alias("modified"))
    )
    files = files.where(~F.substring_index("path", "/", -1).startswith("_") & ~F.substring_index("path", "/", -1).startswith("."))
    return files.groupBy(parent_dir("path").alias("dir_path")).agg(
        F.count(F.lit(1)).alias("part_files"), F.max("modified").alias("modified")
    ).select("dir_path", F.substring_index("dir_path", "/", -1).alias("name"), "part_files", "modified")


def with_snapshot_names(points: DataFrame, extensions: Sequence[str] = ("parquet",)) -> DataFrame:
    """Add ``dir_path``, ``name`` and the parsed ``kind, days, symbol, snapshot_ts``."""
    named = points.select("*", parent_dir("file_path").alias("dir_path"), dir_name("file_path").alias("name"))
    return with_history_identity(named, "name", tuple(extensions))


def history(
    points: DataFrame,
    kinds: Sequence[str] = ("price", "volume"),
    extensions: Sequence[str] = ("parquet",),
    names: DataFrame | None = None,
) -> DataFrame:
    """One typed row per snapshot and timestamp.

    Columns ``name, kind, days, symbol, snapshot_ts, ts_ms, ts_s, value``,
    where ``name`` is the snapshot directory. Files whose directory name does
    not follow the pattern are skipped. Copies of a timestamp inside one
    snapshot (repeated rows, split part files) reduce to the smallest
    non-null value.

    Plan: copies of a point (repeated rows, split part files) are combined
    map-side by the ``(name, ts_ms)`` aggregation before anything is
    shuffled, so even a snapshot repeated many times sends each point once.
    The deduplicated rows are then hash-partitioned by directory name with
    an explicit partition count; any per-snapshot window runs inside that
    partitioning, in parallel. Each distinct name is parsed once and joined
    to its points. A snapshot holds at most a few thousand points (one
    fetch), so no partition grows with the history, and a hot asset's many
    snapshots spread over all tasks.

    ``names`` (a column ``name``) optionally restricts the read to those
    snapshots before the shuffle.
    """
    named = points.select(dir_name("file_path").alias("name"), F.col("timestamp").alias("ts_ms"), "price", "volume")
    kind = F.substring_index(F.col("name"), "_", 1)
    named = named.where(kind.isin(*kinds))
    if tuple(kinds) == ("price",):
        value = F.col("price")
    elif tuple(kinds) == ("volume",):
        value = F.col("volume")
    else:
        value = F.when(kind == "price", F.col("price")).otherwise(F.col("volume"))
    named = named.select("name", "ts_ms", value.alias("value"))
    if names is not None:
        named = named.join(names.select("name").distinct(), "name", "left_semi")
    deduped = named.groupBy("name", "ts_ms").agg(F.min("value").alias("value"))
    deduped = deduped.repartition(shuffle_partitions(points.sparkSession), "name")
    per_name = named.groupBy("name").agg(F.count(F.lit(1)).alias("_rows"))
    snapshots = with_history_identity(per_name, "name", tuple(extensions))
    # Reading the aggregate ``_rows`` keeps the name test above the
    # aggregation, where it runs once for each snapshot.
    snapshots = snapshots.where(F.when(F.col("_rows") > 0, F.col("snapshot_ts")).isNotNull())
    parsed = deduped.join(snapshots.select("name", *SNAPSHOT_ID), "name")
    return parsed.select("name", *SNAPSHOT_ID, "ts_ms", millis_to_seconds("ts_ms").alias("ts_s"), "value")


def read_landed_history(spark: SparkSession, root: str) -> DataFrame:
    """Read snapshots landed by :func:`tickerlake.sinks.snapshots.write_parquet_snapshot`.

    Returns ``kind, symbol, snapshot_ts, seq, ts_ms, value``; the partition
    columns ``snapshot``, ``kind`` and ``symbol`` are read as strings (no type
    inference), and filters on them prune directories.
    """
    ensure_utc(spark)
    schema = "seq bigint, ts_ms bigint, value double, snapshot_ts timestamp, snapshot string, kind string, symbol string"
    df = spark.read.schema(schema).parquet(root)
    return df.select("kind", "symbol", "snapshot_ts", "seq", "ts_ms", "value")


def route_by_kind(hist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split history rows into price rows (``price``) and volume rows (``volume``).

    Price rows go on to the indicators; volume rows pass through as
    ``(timestamp, volume)`` points.
    """
    cols = [c for c in hist.columns if c not in ("kind", "value")]
    prices = hist.where(F.col("kind") == "price").select(*cols, F.col("value").alias("price"))
    volumes = hist.where(F.col("kind") == "volume").select(*cols, F.col("value").alias("volume"))
    return prices, volumes
