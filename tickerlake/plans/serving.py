"""Serving reads of the store: deduplicated samples, ranges, point lists and dashboard views.

Each read filters the write log on key and time before reducing it to first
writes, so the scan only touches the requested series. Registered jobs read
every listed asset over the whole time range; the library functions take
explicit symbols and bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.labels import HISTORY_PRICE, HISTORY_VOLUME, LIVE_PRICE, LIVE_VOLUME, indicator_prefixes
from tickerlake.functions.naming import key_metric, key_symbol
from tickerlake.operators import store as S
from tickerlake.sources.tables import read_table

LIVE_SERIES = {"price": LIVE_PRICE, "volume": LIVE_VOLUME}
HISTORY_SERIES = {"price": HISTORY_PRICE, "volume": HISTORY_VOLUME}
SERIES_KINDS = (HISTORY_PRICE, HISTORY_VOLUME, LIVE_PRICE, LIVE_VOLUME)
MOVING_AVG_SERIES = {"points": "90_DAYS_MOVING_AVERAGE_4D"}
BOLLINGER_SERIES = {"upper": "90_DAYS_UP_BOLLINGER_BAND_4D", "lower": "90_DAYS_LOW_BOLLINGER_BAND_4D"}


def _writes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_writes")


def _asset_symbols(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assets").where(F.col("symbol").isNotNull()).select("symbol").distinct()


def dedupe_samples(spark: SparkSession, root: str) -> DataFrame:
    """The store's write log reduced to one value per series and timestamp, first write winning."""
    return S.dedupe_samples(_writes(spark, root))


def series_range(
    spark: SparkSession,
    root: str,
    metric: str = HISTORY_PRICE,
    symbols: Sequence[str] | None = None,
    start: int = S.MIN_TS,
    end: int = S.MAX_TS,
) -> DataFrame:
    """One metric's samples for the chosen symbols (default: every listed asset) between two epoch seconds."""
    writes = _writes(spark, root)
    if symbols is None:
        return S.series_range_for(writes, metric, _asset_symbols(spark, root), start, end)
    return S.series_range(writes, metric, symbols, start, end)


def collect_points(spark: SparkSession, root: str) -> DataFrame:
    """Every stored series as one time-ordered list of points."""
    return S.collect_points(S.store_samples(_writes(spark, root))).select("metric", "symbol", "n", "points")


def ordered_series(spark: SparkSession, root: str) -> DataFrame:
    """Stored samples oldest first within each series."""
    return S.ordered_series(S.store_samples(_writes(spark, root)))


def _view(spark, root, series, symbols, start, end) -> DataFrame:
    wanted = _asset_symbols(spark, root) if symbols is None else symbols
    return S.view(_writes(spark, root), series, wanted, start, end).select("symbol", *series)


def live_view(spark: SparkSession, root: str, symbols=None, start: int = S.MIN_TS, end: int = S.MAX_TS) -> DataFrame:
    """Per requested symbol, its live price and volume points in range."""
    return _view(spark, root, LIVE_SERIES, symbols, start, end)


def history_view(spark: SparkSession, root: str, symbols=None, start: int = S.MIN_TS, end: int = S.MAX_TS) -> DataFrame:
    """Per requested symbol, its 90-day price and volume points in range."""
    return _view(spark, root, HISTORY_SERIES, symbols, start, end)


def moving_avg_view(spark: SparkSession, root: str, symbols=None, start: int = S.MIN_TS, end: int = S.MAX_TS) -> DataFrame:
    """Per requested symbol, its stored 4-day moving average points in range."""
    return _view(spark, root, MOVING_AVG_SERIES, symbols, start, end)


def bollinger_view(spark: SparkSession, root: str, symbols=None, start: int = S.MIN_TS, end: int = S.MAX_TS) -> DataFrame:
    """Per requested symbol, its stored upper and lower 4-day band points in range."""
    return _view(spark, root, BOLLINGER_SERIES, symbols, start, end)


def _prefix_filter(prefixes: Sequence[str]) -> Column:
    """``key`` starts with one of ``<prefix>:``; starts-with predicates reach the Parquet scan."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("key").startswith(f"{p}:")
    return cond


def on_price_axis(writes: DataFrame, base: str, others: dict[str, str]) -> DataFrame:
    """Rows ``(symbol, ts_s)`` of the ``base`` series with the other series' values at the same time.

    One aggregation over the reduced samples; other series' samples at times
    without a base sample are left out.
    """
    prefixes = [base, *others.values()]
    s = S.store_samples(writes, _prefix_filter(prefixes))
    cols = [F.max(F.when(F.col("metric") == base, F.col("value"))).alias("_base")]
    cols += [F.max(F.when(F.col("metric") == p, F.col("value"))).alias(name) for name, p in others.items()]
    has_base = F.max((F.col("metric") == base).cast("int")).alias("_has")
    agg = s.groupBy("symbol", "ts_s").agg(*cols, has_base)
    return agg.where(F.col("_has") == 1).drop("_has")


def overlay_indicators(spark: SparkSession, root: str, frame: str = "4D") -> DataFrame:
    """Stored mean and both Bollinger bands on each symbol's 90-day price time axis."""
    out = on_price_axis(_writes(spark, root), HISTORY_PRICE, indicator_prefixes(frame))
    return out.select("symbol", "ts_s", F.col("_base").alias("price"), "moving_avg", "upper_band", "lower_band")


def align_price_volume(spark: SparkSession, root: str, layer: str = "90_DAYS") -> DataFrame:
    """Volumes put on the price time axis by exact time, for the 90-day or live layer."""
    if layer not in ("90_DAYS", "LIVE"):
        raise ValueError(f"unknown layer {layer!r}; expected '90_DAYS' or 'LIVE'")
    out = on_price_axis(_writes(spark, root), f"{layer}_PRICE", {"volume": f"{layer}_VOLUME"})
    return out.select("symbol", "ts_s", F.col("_base").alias("price"), "volume")


EXPORT_SCHEMA = "key string, ts_s bigint, value double"


def export_samples(spark: SparkSession, root: str, batch_size: int = 1000, folder: str | None = None) -> DataFrame:
    """Hand every deduplicated store sample to a time-series writer in batches of at most ``batch_size``.

    The writer here is the file-backed :class:`~tickerlake.sinks.store.JsonLinesWriter`
    (one JSON-lines file per batch) under ``folder``, by default a fresh
    folder below the shared checkpoint root. The export runs once; the
    returned rows are the triples the writer received, read back from its
    files.
    """
    from tickerlake.session import job_folder
    from tickerlake.sinks.store import JsonLinesWriter
    from tickerlake.sinks.store import export_samples as export

    target = folder or job_folder(spark, "export")
    local = target.removeprefix("file:")
    samples = S.first_writes(_writes(spark, root)).select("key", "ts_s", "value")
    export(samples, lambda pid: JsonLinesWriter(local, pid), batch_size).write.format("noop").mode("overwrite").save()
    return spark.read.schema(EXPORT_SCHEMA).option("pathGlobFilter", "*.jsonl").json(target)


def series_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How current each registered series is: sample count, last time, and lag behind its metric.

    One row per catalog key. ``samples`` counts the series' stored times and
    ``last_ts_s`` is the latest (0 and null for a series never written);
    ``lag_s`` is the metric's newest sample time minus the series' last one,
    so a feed that stopped shows a growing lag while its peers stay at 0.
    Times later than their own arrival, such as milliseconds stored as
    seconds, are counted in ``future_samples`` and are never the latest.
    """
    catalog = read_table(spark, root, "series_catalog").select("key", "metric", "symbol")
    writes = read_table(spark, root, "store_writes").where("value is not null and instr(key, ':') > 0")
    stored = writes.groupBy("key", "ts_s").agg(F.max(F.unix_seconds("written_at")).alias("_arrived"))
    sane = F.col("ts_s") <= F.col("_arrived")
    per_key = stored.groupBy("key").agg(
        F.count(F.lit(1)).alias("samples"), F.max(F.when(sane, F.col("ts_s"))).alias("last_ts_s"), F.count_if(~sane).alias("future_samples")
    )
    per_metric = per_key.groupBy(key_metric("key").alias("prefix")).agg(F.max("last_ts_s").alias("_newest"))
    out = catalog.withColumn("prefix", key_metric("key")).join(per_key, "key", "left").join(per_metric, "prefix", "left")
    return out.select(
        "key",
        "metric",
        "symbol",
        F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples"),
        "last_ts_s",
        (F.col("_newest") - F.col("last_ts_s")).alias("lag_s"),
        F.coalesce(F.col("future_samples"), F.lit(0)).cast("bigint").alias("future_samples"),
    )


def merged_series(spark: SparkSession, root: str) -> DataFrame:
    """One continuous price and volume series per asset: stored history, then the live samples after its end.

    Live names are scraped acronyms, which the ticker map turns into symbols.
    Samples stamped later than they were written carry milliseconds by
    mistake and are left out. Writes are reduced per stored key before the
    map is joined, and the end of each history is a small table.
    """
    layers = F.create_map(*[F.lit(x) for x in (HISTORY_PRICE, "batch", HISTORY_VOLUME, "batch", LIVE_PRICE, "live", LIVE_VOLUME, "live")])
    writes = S.valid_writes(_writes(spark, root)).where(F.col("ts_s") <= F.unix_seconds("written_at"))
    writes = writes.where(F.instr("key", ":") > 0).withColumn("metric", key_metric("key")).where(F.col("metric").isin(*SERIES_KINDS))
    order = F.struct("written_at", "write_id")
    first = writes.groupBy("key", "metric", "ts_s").agg(F.min(order).alias("_at"), F.min_by("value", order).alias("value"))
    first = first.select("_at", "value", "ts_s", key_symbol("key").alias("name"), layers[F.col("metric")].alias("source"), F.when(F.col("metric").endswith("PRICE"), "price").otherwise("volume").alias("kind"))

    usd = read_table(spark, root, "tickers").where(F.col("ticker").endswith("-USD") & F.col("symbol").isNotNull())
    usd = usd.select(F.expr("left(ticker, length(ticker) - 4)").alias("name"), F.lit("live").alias("source"), F.col("symbol").alias("_mapped"))
    named = first.join(usd, ["name", "source"], "left").withColumn("symbol", F.coalesce("_mapped", "name"))
    samples = named.groupBy("symbol", "kind", "source", "ts_s").agg(F.min_by("value", "_at").alias("value"))

    ends = first.where("source = 'batch'").groupBy(F.col("name").alias("symbol"), "kind").agg(F.max("ts_s").alias("_end"))
    joined = samples.join(ends, ["symbol", "kind"], "left")
    return joined.where("source = 'batch' or _end is null or ts_s > _end").select("symbol", "kind", "ts_s", "value", "source")
