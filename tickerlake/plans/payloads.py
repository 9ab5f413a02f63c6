"""Chart-payload jobs: saved market-chart API responses to history snapshots and store series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.naming import snapshot_name as name_of
from tickerlake.plans.history import indicator_samples
from tickerlake.sources import payloads as P
from tickerlake.session import shuffle_partitions
from tickerlake.sources.tables import read_table

# Span, in days, that every saved chart request asks for.
REQUESTED_DAYS = 90


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chart_payloads")


def _assets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assets")


def explode_market_chart(spark: SparkSession, root: str) -> DataFrame:
    """One row per price pair and per volume pair of every distinct saved payload."""
    payloads = _payloads(spark, root).dropDuplicates(["asset_id", "snapshot_ts", "body"])
    return P.explode_market_chart(payloads)


def attach_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Distinct fetches ``(asset_id, snapshot_ts)`` labelled with the asset's symbol and name."""
    fetches = _payloads(spark, root).select("asset_id", "snapshot_ts").distinct()
    return P.attach_symbol(fetches, _assets(spark, root)).select("asset_id", "snapshot_ts", "symbol", "name")


def snapshot_name(spark: SparkSession, root: str) -> DataFrame:
    """File names of the price and volume snapshots each matched fetch is written under."""
    labelled = attach_symbol(spark, root)
    return labelled.select(
        "asset_id",
        "snapshot_ts",
        name_of(F.lit("price"), F.lit(REQUESTED_DAYS), F.col("symbol"), F.col("snapshot_ts")).alias("price_file"),
        name_of(F.lit("volume"), F.lit(REQUESTED_DAYS), F.col("symbol"), F.col("snapshot_ts")).alias("volume_file"),
    )


def split_payloads(payloads: DataFrame, assets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable payloads labelled with their symbol, and the rejects set aside.

    A payload is usable when its body is a JSON object with both lists and
    its ``asset_id`` is on the asset list. Rejects keep the original columns
    and a ``reason``.
    """
    ids = assets.select("asset_id", "symbol")
    parses = P.is_json_object(F.col("body")) & P.list_is_array(F.col("body"), "prices") & P.list_is_array(
        F.col("body"), "total_volumes"
    )
    tagged = payloads.withColumn("_parses", F.coalesce(parses, F.lit(False))).join(ids, "asset_id", "left")
    good = tagged.where(F.col("_parses") & F.col("symbol").isNotNull()).drop("_parses")
    bad = tagged.where(~F.col("_parses") | F.col("symbol").isNull()).select(
        "asset_id",
        "snapshot_ts",
        "body",
        F.when(~F.col("_parses"), F.lit("unparseable")).otherwise(F.lit("unknown_asset")).alias("reason"),
    )
    return good, bad


def history_from_payloads(payloads: DataFrame, assets: DataFrame) -> DataFrame:
    """Typed history rows ``kind, symbol, snapshot_ts, seq, ts_ms, value`` of usable payloads.

    Payloads sharing a symbol and minute reduce to the latest fetch (then
    greatest body) before the bodies are exploded.
    """
    good, _ = split_payloads(payloads, assets)
    latest = P.latest_payload_per_snapshot(good)
    return P.explode_market_chart(latest, keep=("symbol", "snapshot_ts")).select(
        "kind", "symbol", "snapshot_ts", "seq", "ts_ms", "value"
    )


def ingest_history(spark: SparkSession, root: str) -> DataFrame:
    """Saved payloads to typed price and volume history rows labelled with the symbol."""
    return history_from_payloads(_payloads(spark, root), _assets(spark, root))


def latest_payload_per_symbol(payloads: DataFrame, assets: DataFrame) -> DataFrame:
    """Per symbol, the one payload of its newest snapshot minute."""
    good, _ = split_payloads(payloads, assets)
    per_minute = P.latest_payload_per_snapshot(good)
    pick = F.max_by(F.struct("asset_id", "snapshot_ts", "fetched_at", "body"), F.col("snapshot_ts"))
    best = per_minute.groupBy("symbol").agg(pick.alias("_p"))
    return best.select("symbol", "_p.*")


def refresh_samples_from_payloads(payloads: DataFrame, assets: DataFrame) -> DataFrame:
    """Store samples of price, volume, means and bands from each symbol's latest payload.

    Pairs are ordered by time, then list position. The exploded pairs are
    partitioned per snapshot once, which the indicator windows reuse.
    """
    latest = latest_payload_per_symbol(payloads, assets)
    rows = P.explode_market_chart(latest, keep=("symbol", "snapshot_ts"))
    hist = rows.select("kind", "symbol", "snapshot_ts", "ts_ms", "seq", "value")
    hist = hist.repartition(shuffle_partitions(payloads.sparkSession), "symbol", "kind")
    return indicator_samples(hist, order=("ts_ms", "seq"), keys=("symbol", "kind"))


def hourly_history_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Hourly: payloads to the price, volume, mean and band samples of each symbol's latest snapshot."""
    samples = refresh_samples_from_payloads(_payloads(spark, root), _assets(spark, root))
    return samples.select("metric", "symbol", "ts_s", "value")
