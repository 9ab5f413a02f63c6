"""History-snapshot jobs: read, inspect and index the landed price and volume files,
and compute the trailing indicators published to the store.

Every function here takes ``(spark, root)``, where ``root`` holds the landed
tables, and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions.labels import HISTORY_PRICE, HISTORY_VOLUME
from tickerlake.functions.naming import dir_name, last_segment, parent_dir, with_history_identity
from tickerlake.operators import indicators as ind
from tickerlake.sources.history import SNAPSHOT_ID, history
from tickerlake.sources.quotes import normalize_quotes
from tickerlake.sources.tables import read_table

# Window key of per-snapshot indicators: the snapshot directory name, which is
# also how history rows are partitioned, so windows add no exchange.
PRICE_KEYS = ("name",)
FRAMES = {"4d": ind.PRECEDING_4D, "week": ind.PRECEDING_WEEK}


def points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_points")


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All landed history snapshots as one typed table, one row per snapshot and timestamp."""
    h = history(points(spark, root))
    return h.select("kind", "days", "symbol", "snapshot_ts", "ts_ms", "ts_s", "value")


def parse_snapshot_names(spark: SparkSession, root: str) -> DataFrame:
    """Kind, days, symbol and minute of each distinct history file path (null when the name is off-pattern)."""
    paths = points(spark, root).select("file_path").distinct()
    named = with_history_identity(paths.select("file_path", dir_name("file_path").alias("name")), "name")
    return named.select("file_path", "name", "kind", "days", "symbol", "snapshot_ts")


def manifest(pts: DataFrame) -> DataFrame:
    """One row per snapshot directory: part files, rows (repeats included) and latest modification."""
    d = pts.select(parent_dir("file_path").alias("dir_path"), "file_path", "file_modified")
    return d.groupBy("dir_path").agg(
        F.count_distinct("file_path").alias("part_files"),
        F.count(F.lit(1)).alias("rows"),
        F.max("file_modified").alias("modified"),
    ).select("dir_path", last_segment("dir_path").alias("name"), "part_files", "rows", "modified")


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """List every landed history snapshot directory, whatever its name."""
    return manifest(points(spark, root))


def snapshot_index(pts: DataFrame) -> DataFrame:
    """Distinct well-named snapshots with their row counts: ``kind, days, symbol, snapshot_ts, name, rows``.

    Rows are counted per directory name first (combined map-side), so each
    distinct name is parsed once rather than once per row.
    """
    per_name = pts.groupBy(dir_name("file_path").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    named = with_history_identity(per_name, "name", ("parquet",))
    # The test also reads the aggregate ``rows``, so the optimizer keeps it above
    # the aggregation: names are checked once each, not once per row.
    named = named.where(F.when(F.col("rows") > 0, F.col("snapshot_ts")).isNotNull())
    return named.select(*SNAPSHOT_ID, "name", "rows")


def latest_snapshot_index(pts: DataFrame) -> DataFrame:
    """Per ``(kind, symbol)`` the snapshot with the greatest minute, then days, then name."""
    idx = snapshot_index(pts)
    pick = F.max_by(F.struct("snapshot_ts", "days", "name", "rows"), F.struct("snapshot_ts", "days", "name"))
    best = idx.groupBy("kind", "symbol").agg(pick.alias("_b"))
    return best.select(
        "kind",
        "symbol",
        F.col("_b.snapshot_ts").alias("snapshot_ts"),
        F.col("_b.days").alias("days"),
        F.col("_b.name").alias("name"),
        F.col("_b.rows").alias("rows"),
    )


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot of each kind and symbol by the minute in its name."""
    return latest_snapshot_index(points(spark, root))


def expected_snapshot_count(assets: DataFrame) -> DataFrame:
    """Snapshots a complete run writes: a price and a volume file per listed symbol (one row, ``expected``)."""
    listed = assets.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    return listed.agg((F.count(F.lit(1)) * 2).alias("expected"))


def run_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per run (snapshots sharing one minute): expected, present and extra snapshots, missing assets."""
    pts = points(spark, root)
    assets = read_table(spark, root, "assets").where(F.col("symbol").isNotNull())
    asset_symbols = assets.select("symbol").distinct()
    expected = expected_snapshot_count(assets).scalar()
    universe = asset_symbols.select(F.sort_array(F.collect_list("symbol")).alias("u")).scalar()

    snaps = snapshot_index(pts).select("snapshot_ts", "kind", "symbol").distinct()
    flagged = snaps.join(asset_symbols.withColumn("known", F.lit(True)), "symbol", "left").fillna(False, ["known"])
    per_symbol = flagged.groupBy("snapshot_ts", "symbol", "known").agg(F.count(F.lit(1)).alias("kinds"))
    per_run = per_symbol.groupBy("snapshot_ts").agg(
        F.sum(F.when(F.col("known"), F.col("kinds")).otherwise(0)).alias("present"),
        F.sum(F.when(~F.col("known"), F.col("kinds")).otherwise(0)).alias("extra"),
        F.collect_list(F.when(F.col("known") & (F.col("kinds") == 2), F.col("symbol"))).alias("_full"),
    )
    return per_run.select(
        "snapshot_ts",
        expected.cast("bigint").alias("expected"),
        F.col("present").cast("bigint").alias("present"),
        F.col("extra").cast("bigint").alias("extra"),
        F.sort_array(F.array_except(universe, F.col("_full"))).alias("missing_symbols"),
        (F.col("present") == expected).alias("complete"),
    )


def history_prices(pts: DataFrame) -> DataFrame:
    h = history(pts, kinds=("price",))
    return h.select("name", "kind", "symbol", "days", "snapshot_ts", "ts_ms", F.col("value").alias("price"))


_OUT = ("symbol", "days", "snapshot_ts", "ts_ms", "price")


def moving_avg_4d(spark: SparkSession, root: str) -> DataFrame:
    """Trailing mean over 97 points per price snapshot."""
    return ind.moving_avg_4d(history_prices(points(spark, root)), keys=PRICE_KEYS).select(*_OUT, "ma_4d")


def moving_avg_week(spark: SparkSession, root: str) -> DataFrame:
    """Trailing mean over 169 points per price snapshot."""
    return ind.moving_avg_week(history_prices(points(spark, root)), keys=PRICE_KEYS).select(*_OUT, "ma_week")


def moving_stddev_4d(spark: SparkSession, root: str) -> DataFrame:
    """Trailing sample deviation over 97 points per price snapshot, 0 where undefined."""
    return ind.moving_stddev_4d(history_prices(points(spark, root)), keys=PRICE_KEYS).select(*_OUT, "sd_4d")


def moving_stddev_week(spark: SparkSession, root: str) -> DataFrame:
    """Trailing sample deviation over 169 points per price snapshot, 0 where undefined."""
    return ind.moving_stddev_week(history_prices(points(spark, root)), keys=PRICE_KEYS).select(*_OUT, "sd_week")


def bollinger_4d(spark: SparkSession, root: str) -> DataFrame:
    """Four-day Bollinger bands: 97-point mean ± 2 sample deviations."""
    return ind.bollinger_4d(history_prices(points(spark, root)), keys=PRICE_KEYS).select(
        *_OUT, "ma", "upper_band", "lower_band"
    )


def bollinger_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly Bollinger bands: 169-point mean ± 2 sample deviations."""
    return ind.bollinger_week(history_prices(points(spark, root)), keys=PRICE_KEYS).select(
        *_OUT, "ma", "upper_band", "lower_band"
    )


def breaches(bands: DataFrame, keys=PRICE_KEYS) -> DataFrame:
    """Longest runs of neighbouring points on the same side of the bands.

    ``bands`` holds ``symbol, ts_ms, price, upper_band, lower_band`` and the
    snapshot ``keys``. A price counts as outside from a billionth of itself
    on, which rounding cannot reach; a null price is inside and ends a run.
    """
    margin = F.abs("price") * 1e-9
    side = F.when(F.col("price") - F.col("upper_band") > margin, "above").when(F.col("lower_band") - F.col("price") > margin, "below")
    along = Window.partitionBy(*keys).orderBy("ts_ms")
    sided = bands.withColumn("side", side)
    turned = sided.withColumn("_new", (~F.col("side").eqNullSafe(F.lag("side").over(along))).cast("int"))
    runs = turned.withColumn("_run", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0))).where("side is not null")
    return runs.groupBy(*keys, "symbol", "_run", "side").agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("points"),
        F.when(F.col("side") == "above", F.max("price")).otherwise(F.min("price")).alias("extreme_price"),
    ).select("symbol", "side", "start_ms", "end_ms", "points", "extreme_price")


def band_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Episodes in which each asset's price left its 4-day Bollinger bands, in its newest snapshot."""
    pts = points(spark, root)
    latest = latest_snapshot_index(pts).where("kind = 'price'").select("name")
    prices = history(pts, kinds=("price",), names=latest).withColumnRenamed("value", "price")
    return breaches(ind.bollinger_4d(prices, keys=PRICE_KEYS))


BACKFILL_COLUMNS = [
    f"{m}_{f}" for f in FRAMES for m in ("ma", "sd", "upper", "lower")
]


def indicator_frame(prices: DataFrame, order: tuple[str, ...] = ("ts_ms",), keys=PRICE_KEYS) -> DataFrame:
    """Both frames' mean, deviation and bands for every price point, in one window pass."""
    return ind.bollinger_frames(prices, "price", keys, order, FRAMES)


def backfill_indicators(spark: SparkSession, root: str) -> DataFrame:
    """4-day and weekly indicators for every point of every price snapshot."""
    return indicator_frame(history_prices(points(spark, root))).select(*_OUT, *BACKFILL_COLUMNS)


# Store prefixes of the indicator columns.
INDICATOR_METRICS = {
    "price": HISTORY_PRICE,
    "ma_4d": "90_DAYS_MOVING_AVERAGE_4D",
    "upper_4d": "90_DAYS_UP_BOLLINGER_BAND_4D",
    "lower_4d": "90_DAYS_LOW_BOLLINGER_BAND_4D",
    "ma_week": "90_DAYS_MOVING_AVERAGE_WEEK",
    "upper_week": "90_DAYS_UP_BOLLINGER_BAND_WEEK",
    "lower_week": "90_DAYS_LOW_BOLLINGER_BAND_WEEK",
}


def indicator_samples(hist: DataFrame, order: tuple[str, ...] = ("ts_ms",), keys=PRICE_KEYS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Store samples ``metric, symbol, ts_s, value`` of price, volume, means and bands.

    ``hist`` holds one price and one volume snapshot per symbol, with columns
    ``kind, symbol, value``, the snapshot ``keys`` and the ``order`` columns
    (``ts_ms`` first). Price rows give the price and the six indicator
    series, volume rows the volume series. Null values are dropped; per
    ``(metric, symbol, ts_s)`` the first non-null value by ``order`` wins.
    With several snapshots for a symbol each gives its own samples; ``keep``
    names the snapshot columns that tell them apart.

    Everything runs inside the per-snapshot partitioning: the indicator
    window and the per-second pick share one sort, and only the history
    deduplication shuffles.
    """
    order = tuple(order)
    keys = list(keys)
    price = F.when(F.col("kind") == "price", F.col("value"))
    wide = ind.bollinger_frames(hist.withColumn("price", price), "price", keys, order, FRAMES)
    wide = wide.withColumn("ts_s", F.floor(F.col("ts_ms") / 1000).cast("bigint"))
    per_second = Window.partitionBy(*keys, "kind", "ts_s").orderBy(*order)
    whole = per_second.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    columns = {"value": "value", **{c: c for c in INDICATOR_METRICS if c != "price"}}
    firsts = [F.first(c, ignorenulls=True).over(whole).alias(c) for c in columns]
    picked = wide.select(
        "kind", "symbol", "ts_s", *keep, F.row_number().over(per_second).alias("_rn"), *firsts
    ).where(F.col("_rn") == 1)
    is_price = F.col("kind") == "price"
    entries = [F.struct(F.lit(HISTORY_PRICE).alias("metric"), F.when(is_price, F.col("value")).alias("value"))]
    entries += [
        F.struct(F.lit(metric).alias("metric"), F.when(is_price, F.col(c)).alias("value"))
        for c, metric in INDICATOR_METRICS.items()
        if c != "price"
    ]
    entries.append(F.struct(F.lit(HISTORY_VOLUME).alias("metric"), F.when(~is_price, F.col("value")).alias("value")))
    long = picked.select("symbol", "ts_s", *keep, F.explode(F.array(*entries)).alias("_s"))
    return long.select(F.col("_s.metric").alias("metric"), "symbol", "ts_s", F.col("_s.value").alias("value"), *keep).where(
        F.col("value").isNotNull()
    )


def refresh_samples(pts: DataFrame) -> DataFrame:
    """From each symbol's newest price and volume snapshot, the samples to publish."""
    latest = latest_snapshot_index(pts).select("name")
    return indicator_samples(history(pts, names=latest))


def refresh_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Hourly: price, volume, mean and band series from each symbol's newest snapshots."""
    return refresh_samples(points(spark, root)).select("metric", "symbol", "ts_s", "value")


def landed_samples(pts: DataFrame, quotes: DataFrame) -> DataFrame:
    """All samples that landed files hold: ``metric, symbol, ts_s, value``.

    History gives every snapshot's values and indicators; where snapshots
    overlap the earliest one counts, then the one of most days, as if they
    had been published when they were fetched. Quote snapshots give the live
    series, the first scrape of a minute counting, then the smaller value.
    """
    stored = indicator_samples(history(pts), keep=("snapshot_ts", "days"))
    # the minute, then the days from many to few, as one number: a plain number is compared in a hash table, a struct needs a sort
    turn = F.expr("unix_seconds(snapshot_ts) div 60 * 2147483648 - coalesce(days, 2147483647)")
    stored = stored.groupBy("metric", "symbol", "ts_s").agg(F.min_by("value", turn).alias("value"))
    live = normalize_quotes(quotes, keep=("extraction_time",))
    live = live.groupBy("metric", "symbol", "ts_s").agg(F.min(F.struct("extraction_time", "value")).getField("value").alias("value"))
    return stored.unionByName(live)


WEEKLY_FILE_COLUMNS = ("name", "kind", "symbol", "snapshot_ts", "ts_ms", "ts_s", "value", "ma_week", "upper_week", "lower_week")


def weekly_indicator_files(pts: DataFrame) -> DataFrame:
    """Per landed history file: points with the weekly mean and bands (price files only).

    Volume files pass through with null indicators. Windows run per
    snapshot inside the partitioning :func:`history` already made.
    """
    hist = history(pts).withColumn("price", F.when(F.col("kind") == "price", F.col("value")))
    w = ind.bollinger(hist, "price", PRICE_KEYS, ("ts_ms",), ind.PRECEDING_WEEK, names=("ma_week", "sd_week", "upper_week", "lower_week"))
    is_price = F.col("kind") == "price"
    return w.select(
        "name",
        "kind",
        "symbol",
        "snapshot_ts",
        "ts_ms",
        "ts_s",
        "value",
        *[F.when(is_price, F.col(c)).alias(c) for c in ("ma_week", "upper_week", "lower_week")],
    )
