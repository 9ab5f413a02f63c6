"""Forecast accuracy on held-out points, and KPIs against a brute-force pandas computation."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickerlake.plans import analytics as A
from tickerlake.plans import history as H
from tickerlake.sources.tables import read_table


def test_forecast_recovers_a_trend_on_held_out_hours(spark):
    rnd = random.Random(3)
    start, drift, hours = 1_700_000_000, 0.002, 24 * 10
    rows = []
    for h in range(hours + 24):
        price = 100.0 * math.exp(drift * h + rnd.gauss(0, 0.003))
        rows.append(("T", start + 3600 * h, price))
    train = spark.createDataFrame(rows[:hours], "symbol string, ts_s bigint, value double")
    held_out = {ts: p for _, ts, p in rows[hours:]}
    fc = A.forecast_prices(train).collect()
    assert len(fc) == 24
    errors = [abs(r.forecast / held_out[r.ts_s] - 1) for r in fc]
    assert max(errors) < 0.02
    inside = sum(r.lower <= held_out[r.ts_s] <= r.upper for r in fc)
    assert inside >= 20
    assert fc[0].hourly_drift == pytest.approx(math.exp(drift) - 1, abs=3e-4)


def test_forecast_on_landed_history_is_well_formed(spark, sf001):
    fc = A.price_forecast(spark, sf001)
    per_symbol = fc.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.min("horizon_h"), F.max("horizon_h")).collect()
    assert per_symbol and all(r["n"] == 24 for r in per_symbol)
    assert fc.where(~((F.col("lower") <= F.col("forecast")) & (F.col("forecast") <= F.col("upper")))).count() == 0


def _brute_kpis(points: pd.DataFrame) -> pd.DataFrame:
    pts = points.copy()
    pts["name"] = pts["file_path"].str.split("/").str[-2]
    m = pts["name"].str.extract(r"^(price|volume)_(\d+)_days_(.+)_(\d{4}-\d{2}-\d{2}_\d{2}-\d{2})\.parquet$")
    pts["kind"], pts["days"], pts["symbol"], pts["stamp"] = m[0], m[1].astype(float), m[2], m[3]
    pts = pts.dropna(subset=["kind"])
    latest = pts.sort_values(["stamp", "days", "name"]).groupby(["kind", "symbol"]).tail(1)[["kind", "symbol", "name"]]
    pts = pts.merge(latest, on=["kind", "symbol", "name"])
    pts["value"] = np.where(pts["kind"] == "price", pts["price"], pts["volume"])
    pts = pts.groupby(["kind", "symbol", "name", "timestamp"], as_index=False)["value"].min()
    out = {}
    for sym, g in pts[pts["kind"] == "price"].dropna(subset=["value"]).groupby("symbol"):
        g = g.sort_values("timestamp")
        v = g["value"].to_numpy()
        ts_s = g["timestamp"].to_numpy() // 1000
        last_ts = ts_s[-1]

        def before(sec):
            ok = ts_s <= last_ts - sec
            return v[ok][-1] if ok.any() else np.nan

        lr = np.log(v[1:] / v[:-1])
        chg = np.diff(v, prepend=np.nan)
        gains = pd.Series(np.clip(chg, 0, None)).rolling(14, min_periods=1).mean().iloc[-1]
        losses = pd.Series(np.clip(-chg, 0, None)).rolling(14, min_periods=1).mean().iloc[-1]
        vol = pts[(pts["kind"] == "volume") & (pts["symbol"] == sym)].dropna(subset=["value"])
        out[sym] = {
            "last_price": v[-1],
            "return_24h": v[-1] / before(86400) - 1,
            "return_7d": v[-1] / before(7 * 86400) - 1,
            "volatility_annual": np.std(lr, ddof=1) * math.sqrt(24 * 365) if len(lr) > 1 else np.nan,
            "max_drawdown": np.min(v / np.maximum.accumulate(v) - 1),
            "rsi_14": 100.0 if losses == 0 else 100 - 100 / (1 + gains / losses),
            "avg_volume_24h": vol[vol["timestamp"] // 1000 > last_ts - 86400]["value"].mean(),
        }
    return pd.DataFrame.from_dict(out, orient="index")


def test_kpis_match_brute_force(spark, sf001):
    want = _brute_kpis(read_table(spark, sf001, "snapshot_points").toPandas())
    got = A.snapshot_kpis(A.latest_history(H.points(spark, sf001))).toPandas().set_index("symbol")
    assert sorted(got.index) == sorted(want.index)
    for col in want.columns:
        assert np.allclose(got.loc[want.index, col].astype(float), want[col].astype(float), rtol=1e-9, equal_nan=True), col
