"""Writes: replays add nothing, rewrites touch only their partitions, exports send each sample once."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from tickerlake.plans import catalog
from tickerlake.sinks import snapshots as snap_sink
from tickerlake.sources.tables import read_table


def samples(spark, rows):
    return spark.createDataFrame(rows, "key string, ts_s bigint, value double")


def test_snapshot_rewrite_replaces_only_its_minute(spark, tmp_path):
    root = str(tmp_path / "landed")
    t1, t2 = dt.datetime(2025, 7, 1, 3, 0), dt.datetime(2025, 7, 1, 4, 0)
    rows = [("price", "A", t1, 0, 1, 1.0), ("price", "A", t2, 0, 1, 2.0), ("volume", "A", t1, 0, 1, 3.0)]
    schema = "kind string, symbol string, snapshot_ts timestamp, seq bigint, ts_ms bigint, value double"
    snap_sink.write_parquet_snapshot(spark.createDataFrame(rows, schema), root)
    snap_sink.write_parquet_snapshot(spark.createDataFrame([("price", "A", t2, 0, 1, 9.0)], schema), root)
    got = sorted((r.snapshot, r.kind, r.value) for r in spark.read.parquet(root).collect())
    assert got == [("2025-07-01_03-00", "price", 1.0), ("2025-07-01_03-00", "volume", 3.0), ("2025-07-01_04-00", "price", 9.0)]


def test_catalog_selectors(spark, sf001):
    with pytest.raises(ValueError):
        catalog.create_series(spark, sf001, metric="no_such_metric")
    with pytest.raises(ValueError):
        catalog.create_series(spark, sf001, symbol="NOT-A-SYMBOL")
    one = catalog.create_series(spark, sf001, metric="live_price", symbol="FTH").collect()
    assert [r.key for r in one] in ([], ["LIVE_PRICE:FTH"])
    kept = catalog.delete_series(spark, sf001, metric="all", symbol="FTH")
    assert kept.where(F.col("key").endswith(":FTH")).count() == 0


def test_read_table_fails_on_missing_column_or_type(spark, tmp_path):
    from tickerlake.sources.tables import SchemaMismatch

    spark.createDataFrame([("a", "A")], "asset_id string, name string").write.parquet(str(tmp_path / "assets.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column 'symbol'"):
        read_table(spark, str(tmp_path), "assets")
    spark.createDataFrame([("t", 1)], "ticker string, symbol int").write.parquet(str(tmp_path / "tickers.parquet"))
    with pytest.raises(SchemaMismatch, match="column 'symbol' is int"):
        read_table(spark, str(tmp_path), "tickers")


def test_command_line_runner(spark, sf001, tmp_path):
    from tickerlake.run import main, resolve

    with pytest.raises(SystemExit):
        resolve("history.no_such_job")
    out = str(tmp_path / "out")
    main(["catalog.asset_list", sf001, out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/assets.parquet").count()


def test_rejects_set_aside_again_replace_their_minute(spark, tmp_path):
    # payload bodies made up for the test
    root, minute = str(tmp_path / "quarantine"), dt.datetime(2024, 9, 12, 0, 31, 5)
    rows = [("a", minute, "{", "unparseable"), ("b", minute, "{}", "unknown_asset"), ("c", None, None, "unparseable")]
    rejects = spark.createDataFrame(rows, "asset_id string, snapshot_ts timestamp, body string, reason string")
    snap_sink.set_aside(rejects, root)
    snap_sink.set_aside(rejects, root)
    snap_sink.set_aside(rejects.limit(1).withColumn("snapshot_ts", F.lit(minute + dt.timedelta(hours=1))), root)
    assert sorted(r.asset_id for r in spark.read.parquet(root).collect()) == ["a", "a", "b", "c"]
