"""Trailing-row indicators: frame sizes, nulls, and the chunked form against one big window."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tickerlake.operators import indicators as ind


def series(spark, prices, symbol="S"):
    rows = [(symbol, i, None if p is None else float(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "symbol string, ts bigint, price double")


def test_frame_of_two_preceding(spark):
    df = ind.bollinger(series(spark, [10, 12, 14, 20, 20, 20]), "price", ["symbol"], ["ts"], 2)
    got = [(r.ma, r.sd, r.upper_band, r.lower_band) for r in df.orderBy("ts").collect()]
    want = [
        (10, 0, 10, 10),
        (11, 1.414214, 13.828427, 8.171573),
        (12, 2, 16, 8),
        (15.333333, 4.163332, 23.659997, 7.006669),
        (18, 3.464102, 24.928203, 11.071797),
        (20, 0, 20, 20),
    ]
    for g, w in zip(got, want):
        assert g == pytest.approx(w, abs=1e-6)


@pytest.mark.parametrize(
    "preceding, mean, sd", [(5, 197.5, 1.870829), (10, 195, 3.316625), (30, 185, 9.092121), (96, 152, 28.145456), (168, 116, 48.930222)]
)
def test_frame_sizes_hold_n_plus_one_rows(spark, preceding, mean, sd):
    df = ind.bollinger(series(spark, list(range(1, 201))), "price", ["symbol"], ["ts"], preceding)
    last = df.orderBy(F.desc("ts")).first()
    assert last.ma == pytest.approx(mean, abs=1e-6)
    assert last.sd == pytest.approx(sd, abs=1e-6)


def test_long_frames_equal_sliding_ones_without_going_through_them_row_by_row(spark):
    rnd = random.Random(3)
    prices = [None if rnd.random() < 0.1 else 50_000 + rnd.random() for _ in range(400)]
    df = series(spark, prices).unionByName(series(spark, [0.1] * 200, "EVEN")).unionByName(series(spark, [None] * 5, "NONE"))
    got = ind.bollinger_frames(df, "price", ["symbol"], ["ts"], {"4d": 96, "week": 168})
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "lag(" in plan and "currentrow" not in plan
    for name, preceding in (("4d", 96), ("week", 168)):
        w = Window.partitionBy("symbol").orderBy("ts").rowsBetween(-preceding, 0)
        got = got.withColumn(f"want_ma_{name}", F.avg("price").over(w)).withColumn(f"want_sd_{name}", F.coalesce(F.stddev_samp("price").over(w), F.lit(0.0)))
    for r in got.collect():
        for c in ("ma_4d", "sd_4d", "ma_week", "sd_week"):
            assert (r[c] is None) == (r[f"want_{c}"] is None)
            assert r[c] is None or r[c] == pytest.approx(r[f"want_{c}"], rel=1e-9, abs=0)


def test_null_holds_place_and_empty_input(spark):
    df = ind.bollinger(series(spark, [None, 4.0, None, 8.0]), "price", ["symbol"], ["ts"], 1)
    got = [(r.ma, r.sd) for r in df.orderBy("ts").collect()]
    assert got == [(None, 0.0), (4.0, 0.0), (4.0, 0.0), (8.0, 0.0)]
    empty = spark.createDataFrame([], "symbol string, ts bigint, price double")
    assert ind.bollinger(empty, "price", ["symbol"], ["ts"], 3).count() == 0


def test_symbols_do_not_mix(spark):
    a = series(spark, [1.0, 2.0, 3.0], "A")
    b = series(spark, [100.0, 200.0, 300.0], "B")
    out = ind.moving_avg(a.unionByName(b), "price", ["symbol"], ["ts"], 5).where("symbol = 'A'")
    assert [r.ma for r in out.orderBy("ts").collect()] == [1.0, 1.5, 2.0]


def _quotes(spark, n_hot=3000, n_cold=40, seed=7):
    """A hot symbol with most rows, several sparse ones, ties, nulls and day gaps."""
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n_hot):
        ts = base + dt.timedelta(minutes=17 * i + (i % 5 == 0) * 4000)
        price = None if i % 97 == 0 else round(rnd.uniform(1, 100), 4)
        rows.append(("HOT", ts, f"f{i % 3}", price))
    for s in range(5):
        for i in range(n_cold):
            ts = base + dt.timedelta(days=rnd.randint(0, 120), minutes=rnd.randint(0, 3), seconds=i)
            rows.append((f"C{s}", ts, "f0", round(rnd.uniform(1, 10), 2)))
    rows.append(("TIE", base, "f1", 1.0))
    rows.append(("TIE", base, "f2", 2.0))
    return spark.createDataFrame(rows, "symbol string, ts timestamp, file string, price double")


def test_chunked_trailing_equals_single_window(spark):
    df = _quotes(spark)
    order = ["ts", "file"]
    chunked = ind.short_moving_avgs(df, keys=["symbol"], order=order)
    w = Window.partitionBy("symbol").orderBy(*order)
    brute = df.select(
        "*", *[F.avg("price").over(w.rowsBetween(-n, 0)).alias(f"ma_{n}") for n in ind.SHORT_PRECEDING]
    )
    cols = ["symbol", "ts", "file", "price", "ma_5", "ma_10", "ma_30"]
    assert_same_rows(chunked.select(*cols).collect(), brute.select(*cols).collect())


def test_chunked_trailing_with_hour_chunks_spreads_hot_key(spark):
    df = _quotes(spark)
    chunked = ind.short_moving_avgs(df, keys=["symbol"], order=["ts", "file"], chunk=F.date_trunc("hour", "ts"))
    w = Window.partitionBy("symbol").orderBy("ts", "file")
    brute = df.select("*", F.avg("price").over(w.rowsBetween(-30, 0)).alias("ma_30"))
    cols = ["symbol", "ts", "file", "ma_30"]
    assert_same_rows(chunked.select(*cols).collect(), brute.select(*cols).collect())
