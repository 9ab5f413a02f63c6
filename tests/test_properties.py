"""Properties of the indicators and the packet round trip, over generated inputs."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tickerlake.operators import indicators as ind

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

prices = st.lists(
    st.one_of(st.none(), st.floats(min_value=0.001, max_value=1e6, allow_nan=False, allow_infinity=False)),
    min_size=1,
    max_size=60,
)


def frame(spark, rows):
    return spark.createDataFrame(rows, "symbol string, ts bigint, price double")


@SETTINGS
@given(values=prices, preceding=st.integers(min_value=0, max_value=12))
def test_bands_bracket_the_mean(spark, values, preceding):
    rows = [("S", i, v) for i, v in enumerate(values)]
    out = ind.bollinger(frame(spark, rows), "price", ["symbol"], ["ts"], preceding).collect()
    for r in out:
        if r.ma is None:
            assert r.upper_band is None and r.lower_band is None
        else:
            assert r.sd >= 0
            assert r.lower_band <= r.ma * (1 + 1e-12) + 1e-9 and r.ma <= r.upper_band * (1 + 1e-12) + 1e-9


@SETTINGS
@given(value=st.floats(min_value=0.01, max_value=1e5, allow_nan=False), n=st.integers(min_value=1, max_value=40))
def test_constant_series_has_zero_width(spark, value, n):
    rows = [("S", i, value) for i in range(n)]
    out = ind.bollinger(frame(spark, rows), "price", ["symbol"], ["ts"], 5).collect()
    assert all(abs(r.upper_band - r.lower_band) <= 1e-9 * value for r in out)


@SETTINGS
@given(a=prices, b=prices, seed=st.integers(min_value=0, max_value=10_000))
def test_order_partitioning_and_other_symbols_do_not_matter(spark, a, b, seed):
    rows_a = [("A", i, v) for i, v in enumerate(a)]
    rows_b = [("B", i, v) for i, v in enumerate(b)]
    alone = ind.bollinger(frame(spark, rows_a), "price", ["symbol"], ["ts"], 4).collect()
    mixed = frame(spark, rows_b + rows_a).repartition(3).orderBy(F.rand(seed))
    together = ind.bollinger(mixed, "price", ["symbol"], ["ts"], 4).where("symbol = 'A'").collect()
    assert_same_rows(together, alone)


@SETTINGS
@given(
    gaps=st.lists(st.integers(min_value=0, max_value=5000), min_size=1, max_size=80),
    chunk_minutes=st.sampled_from([1, 7, 60, 1440]),
    preceding=st.integers(min_value=1, max_value=9),
)
def test_chunked_window_equals_one_window(spark, gaps, chunk_minutes, preceding):
    base = dt.datetime(2025, 1, 1)
    t, rows = 0, []
    for i, g in enumerate(gaps):
        t += g
        rows.append(("K" if i % 4 else "L", base + dt.timedelta(minutes=t, seconds=i), float(i % 13) if i % 5 else None))
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, price double")
    chunk = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / (60 * chunk_minutes)) * (60 * chunk_minutes))
    got = ind.chunked_trailing(df, ["symbol"], ["ts"], chunk, preceding, lambda w: {"m": F.avg("price").over(w(preceding))})
    w = Window.partitionBy("symbol").orderBy("ts").rowsBetween(-preceding, 0)
    want = df.withColumn("m", F.avg("price").over(w))
    assert_same_rows(got.select("symbol", "ts", "price", "m").collect(), want.collect())


acronyms = st.text(alphabet=st.characters(codec="utf-8", exclude_characters='"\\\x00'), min_size=0, max_size=8)
