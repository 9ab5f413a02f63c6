"""Physical plans: shuffles where expected, no Python workers in SQL-only jobs, pruned scans."""

from __future__ import annotations

import os

import pytest

from tickerlake.plans import catalog, history, payloads, serving
from tickerlake.sinks.snapshots import write_parquet_snapshot
from tickerlake.sources.history import list_snapshot_files, read_csv_snapshots, read_landed_history, read_parquet_snapshots

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

SQL_ONLY = [
    history.bollinger_4d, history.backfill_indicators, history.refresh_indicators, history.run_completeness,
    payloads.hourly_history_refresh,
    
    serving.collect_points, serving.overlay_indicators, catalog.create_series,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", SQL_ONLY, ids=lambda f: f.__name__)
def test_no_python_workers(spark, sf001, fn):
    plan = plan_of(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_range_read_pushes_key_and_time_into_the_scan(spark, sf001):
    df = serving.series_range(spark, sf001, metric="LIVE_PRICE", symbols=["FTH", "JAV"], start=0, end=2_000_000_000)
    plan = plan_of(df)
    assert "PushedFilters" in plan and "In(key" in plan and "GreaterThanOrEqual(ts_s" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(history.latest_snapshots(spark, sf001))
    assert "ReadSchema: struct<file_path:string>" in plan


def test_snapshot_readers_round_trip(spark, sf001, tmp_path):
    hist = payloads.ingest_history(spark, sf001)
    landed = str(tmp_path / "landed")
    write_parquet_snapshot(hist, landed)
    back = read_landed_history(spark, landed)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, hist.select(*back.columns).collect()))

    files = str(tmp_path / "files")
    pts = history.points(spark, sf001).limit(500).toPandas()
    for i, (path, part) in enumerate(pts.groupby("file_path")):
        d = os.path.join(files, path.split("/")[-2])
        os.makedirs(d, exist_ok=True)
        part[["timestamp", "price", "volume"]].to_parquet(os.path.join(d, "part-0.parquet"), index=False)
        part[["timestamp", "price", "volume"]].to_csv(os.path.join(d, "part-0.csv"), index=False)
    listing = list_snapshot_files(spark, files).collect()
    assert {r.name for r in listing} == {p.split("/")[-2] for p in pts["file_path"]}
    assert read_parquet_snapshots(spark, [f"{files}/*/*.parquet"]).count() == len(pts)
    assert read_csv_snapshots(spark, [f"{files}/*/*.csv"]).count() == len(pts)
