"""Consolidated-dashboard analytics: short-term price forecasts and key indicators per asset.

Both jobs combine the newest landed history snapshots (hourly points over
the last 90 days) with the serving store, and use only algebraic aggregates
(partial aggregation before the shuffle) or windows inside one snapshot
(bounded partitions), so a hot asset does not concentrate work in a task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions.labels import HISTORY_PRICE, LIVE_PRICE
from tickerlake.functions.naming import key_metric, key_symbol
from tickerlake.operators.store import first_writes
from tickerlake.plans.history import latest_snapshot_index
from tickerlake.sources.history import history
from tickerlake.sources.tables import read_table

HOUR = 3600
DAY = 24 * HOUR
# Forecast settings: fit on the last week of points, forecast 24 hourly steps.
FIT_SECONDS = 7 * DAY
HORIZON_HOURS = 24
BAND_SIGMAS = 2.0
# Hours in a year, to annualise hourly volatility.
HOURS_PER_YEAR = 24 * 365
RSI_PERIOD = 14
# Epoch seconds reach this in the year 5138; a larger time is in milliseconds.
MILLISECONDS_FROM = 100_000_000_000


def _store_series(writes: DataFrame, prefix: str) -> DataFrame:
    """First-write samples of one metric: ``symbol, ts_s, value``."""
    w = writes.where(F.col("key").startswith(f"{prefix}:"))
    s = first_writes(w)
    return s.where(key_metric("key") == prefix).select(key_symbol("key").alias("symbol"), "ts_s", "value")


def latest_history(pts: DataFrame) -> DataFrame:
    """Points of each symbol's newest price and volume snapshots: ``name, kind, symbol, ts_s, ts_ms, value``."""
    latest = latest_snapshot_index(pts).select("name")
    return history(pts, names=latest).select("name", "kind", "symbol", "ts_ms", "ts_s", "value")


def price_history(pts: DataFrame, writes: DataFrame) -> DataFrame:
    """Hourly price points per symbol: the newest snapshot, completed by stored 90-day prices.

    Where both have a point at the same second, the snapshot's value wins.
    """
    snap = latest_history(pts).where((F.col("kind") == "price") & F.col("value").isNotNull())
    snap = snap.select("symbol", "ts_s", "value", F.lit(0).alias("_src"))
    stored = _store_series(writes, HISTORY_PRICE).select("symbol", "ts_s", "value", F.lit(1).alias("_src"))
    both = snap.unionByName(stored)
    return both.groupBy("symbol", "ts_s").agg(F.min_by("value", "_src").alias("value"))


def forecast_prices(prices: DataFrame, fit_seconds: int = FIT_SECONDS, horizon_hours: int = HORIZON_HOURS) -> DataFrame:
    """Log-linear trend forecast per symbol with prediction bands.

    On the last ``fit_seconds`` of positive prices before a symbol's latest
    point, ``ln(price)`` is regressed on hours (ordinary least squares from
    the built-in ``regr_*`` aggregates). Each of the next ``horizon_hours``
    hours gets the trend value and a band of ±2 residual standard errors
    widened for the distance from the fitted hours.
    """
    last = prices.groupBy("symbol").agg(F.max("ts_s").alias("last_ts"))
    fit = prices.join(last, "symbol").where(
        (F.col("ts_s") > F.col("last_ts") - fit_seconds) & (F.col("value") > 0)
    )
    x = (F.col("ts_s") - F.col("last_ts")) / F.lit(HOUR)
    y = F.log(F.col("value"))
    model = fit.groupBy("symbol", "last_ts").agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_count(y, x).alias("n"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("xbar"),
    )
    resid_var = F.when(
        F.col("n") > 2, F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0)) / (F.col("n") - 2)
    )
    model = model.withColumn("sigma", F.sqrt(resid_var)).where(F.col("slope").isNotNull())
    steps = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("horizon_h"))
    h = F.col("horizon_h").cast("double")
    center = F.col("intercept") + F.col("slope") * h
    half_width = F.lit(BAND_SIGMAS) * F.col("sigma") * F.sqrt(
        F.lit(1.0) + F.lit(1.0) / F.col("n") + (h - F.col("xbar")) ** 2 / F.col("sxx")
    )
    return steps.select(
        "symbol",
        F.col("horizon_h").cast("int").alias("horizon_h"),
        (F.col("last_ts") + F.col("horizon_h") * HOUR).alias("ts_s"),
        F.exp(center).alias("forecast"),
        F.exp(center - half_width).alias("lower"),
        F.exp(center + half_width).alias("upper"),
        (F.exp(F.col("slope")) - 1).alias("hourly_drift"),
        F.col("n").cast("bigint").alias("n_points"),
    )


def price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day hourly price forecast of every asset from its stored and landed history."""
    pts = read_table(spark, root, "snapshot_points")
    writes = read_table(spark, root, "store_writes")
    return forecast_prices(price_history(pts, writes))


def snapshot_kpis(hist: DataFrame) -> DataFrame:
    """Per symbol, indicators of its newest price and volume snapshot.

    Returns over 24 hours, 7 and 30 days (against the last point at or
    before that far back), annualised volatility of point-to-point log
    returns, the deepest drawdown from a running peak, a 14-step RSI at the
    last point, and the mean volume over the last 24 hours. Windows run per
    snapshot (bounded rows); the rest are plain aggregates.
    """
    prices = hist.where((F.col("kind") == "price") & F.col("value").isNotNull())
    in_snap = Window.partitionBy("name").orderBy("ts_ms")
    change = F.col("value") - F.lag("value").over(in_snap)
    log_ret = F.log(F.col("value") / F.lag("value").over(in_snap))
    peak = F.max("value").over(in_snap.rowsBetween(Window.unboundedPreceding, 0))
    p = prices.select("name", "symbol", "ts_s", "ts_ms", "value", change.alias("chg"), log_ret.alias("lr"), peak.alias("peak"))
    rsi_w = in_snap.rowsBetween(-(RSI_PERIOD - 1), 0)
    gain = F.avg(F.greatest(F.col("chg"), F.lit(0.0))).over(rsi_w)
    loss = F.avg(F.greatest(-F.col("chg"), F.lit(0.0))).over(rsi_w)
    rsi = F.when(loss == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))
    p = p.withColumn("rsi", rsi)

    last = p.groupBy("symbol").agg(
        F.max("ts_s").alias("last_ts_s"),
        F.max_by("value", "ts_ms").alias("last_price"),
        F.max_by("rsi", "ts_ms").alias("rsi_14"),
        (F.stddev_samp("lr") * F.lit(math.sqrt(HOURS_PER_YEAR))).alias("volatility_annual"),
        F.min(F.col("value") / F.col("peak") - 1).alias("max_drawdown"),
    )
    back = p.join(last.select("symbol", "last_ts_s"), "symbol")

    def price_before(seconds: int):
        """Price of the last point at least ``seconds`` before the latest one."""
        old_enough = F.col("ts_s") <= F.col("last_ts_s") - seconds
        return F.max_by(F.when(old_enough, F.col("value")), F.when(old_enough, F.col("ts_ms")))

    olds = back.groupBy("symbol").agg(
        price_before(DAY).alias("p_24h"), price_before(7 * DAY).alias("p_7d"), price_before(30 * DAY).alias("p_30d")
    )
    vols = hist.where((F.col("kind") == "volume") & F.col("value").isNotNull()).join(last.select("symbol", "last_ts_s"), "symbol")
    avg_vol = vols.where(F.col("ts_s") > F.col("last_ts_s") - DAY).groupBy("symbol").agg(F.avg("value").alias("avg_volume_24h"))
    out = last.join(olds, "symbol", "left").join(avg_vol, "symbol", "left")
    return out.select(
        "symbol",
        "last_ts_s",
        "last_price",
        (F.col("last_price") / F.col("p_24h") - 1).alias("return_24h"),
        (F.col("last_price") / F.col("p_7d") - 1).alias("return_7d"),
        (F.col("last_price") / F.col("p_30d") - 1).alias("return_30d"),
        "volatility_annual",
        "max_drawdown",
        "rsi_14",
        "avg_volume_24h",
    )


def indicator_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Key indicators per asset: returns, volatility, drawdown, RSI, volume, and the live premium.

    The premium compares the newest live price with the last close only if they
    are at most a day apart, else it is null. Live samples stamped in milliseconds
    by mistake are left out.
    """
    pts = read_table(spark, root, "snapshot_points")
    writes = read_table(spark, root, "store_writes")
    kpis = snapshot_kpis(latest_history(pts))
    live = _store_series(writes, LIVE_PRICE).where(F.col("ts_s") < MILLISECONDS_FROM)
    live = live.groupBy("symbol").agg(F.max_by("value", "ts_s").alias("live_price"), F.max("ts_s").alias("live_ts_s"))
    near = F.abs(F.col("live_ts_s") - F.col("last_ts_s")) <= DAY
    return kpis.join(live, "symbol", "left").withColumn("live_premium", F.when(near, F.col("live_price") / F.col("last_price") - 1))
