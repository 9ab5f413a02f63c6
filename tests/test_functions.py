"""Scalar column functions on hand-built rows, odd inputs included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake.functions import (
    floor_minute,
    format_extraction_time,
    key_metric,
    key_symbol,
    millis_to_seconds,
    parse_extraction_time,
    parse_magnitude,
    parse_percentage,
    parse_price,
    parse_signed_number,
    parse_snapshot_name,
    quote_snapshot_minute,
    series_key,
    snapshot_name,
    to_epoch_seconds,
)
from tickerlake.functions.naming import dir_name, parent_dir


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "ms, seconds",
    [(1725412609943, 1725412609), (-1500, -2), (0, 0), (999, 0), (-1, -1)],
)
def test_millis_to_seconds_floors(spark, ms, seconds):
    assert one(spark, millis_to_seconds("v"), ms, "v bigint") == seconds


@pytest.mark.parametrize(
    "text, value",
    [("57,123.45", 57123.45), ("0.000013", 0.000013), ("--", None), ("5D", None), ("NaN", None), ("", None),
     (None, None), ("-5", None), ("1.", None), (".5", None), ("1,2,3", 123.0)],
)
def test_parse_price(spark, text, value):
    assert one(spark, parse_price("v"), text) == value


@pytest.mark.parametrize(
    "text, value",
    [("2.5M", 2_500_000.0), ("1.001B", 1_001_000_000.0), ("1.2T", 1_200_000_000_000.0), ("987,654", 987654.0),
     ("12K", None), ("2.5m", None), ("1,234.5M", None), ("M", None), ("--", None), ("31.2B", 31_200_000_000.0)],
)
def test_parse_magnitude(spark, text, value):
    assert one(spark, parse_magnitude("v"), text) == value


def test_signed_numbers_and_percentages(spark):
    assert one(spark, parse_signed_number("v"), "-2,668.10") == -2668.10
    assert one(spark, parse_signed_number("v"), "+0.28") == 0.28
    assert one(spark, parse_percentage("v"), "(+0.21%)") == 0.21
    assert one(spark, parse_percentage("v"), "(-5.20%)") == -5.20
    assert one(spark, parse_magnitude("v", signed=True), "-1.5M") == -1_500_000.0


def test_time_chain(spark):
    ts = parse_extraction_time("v")
    assert one(spark, to_epoch_seconds(floor_minute(ts)), "2024-09-12 00-31-45") == 1726101060
    assert one(spark, ts, "2024-09-12 00:31:45") is None
    assert one(spark, ts, "2024-02-30 00-31-45") is None
    assert one(spark, format_extraction_time(F.to_timestamp(F.lit("2024-09-12 00:31:45"))), "x") == "2024-09-12 00-31-45"


def test_series_keys(spark):
    assert one(spark, series_key(F.lit("LIVE_PRICE"), F.col("v")), "BTC") == "LIVE_PRICE:BTC"
    assert one(spark, series_key(F.lit("LIVE_PRICE"), F.col("v")), None) is None
    assert one(spark, key_metric("v"), "A:B:C") == "A"
    assert one(spark, key_symbol("v"), "A:B:C") == "B:C"
    assert one(spark, key_symbol("v"), "NOCOLON") is None
    assert one(spark, key_metric("v"), "NOCOLON") == "NOCOLON"


@pytest.mark.parametrize(
    "name, expected",
    [
        ("price_90_days_BTC_2024-09-12_00-31.parquet", ("price", 90, "BTC", dt.datetime(2024, 9, 12, 0, 31))),
        ("volume_30_days_ETH_2031-01-02_03-04.csv", ("volume", 30, "ETH", dt.datetime(2031, 1, 2, 3, 4))),
        ("_SUCCESS", (None, None, None, None)),
        ("price_90_days_DKR _2025-07-01_03-00.parquet", ("price", 90, "DKR ", dt.datetime(2025, 7, 1, 3, 0))),
        ("price_90_days_X_2025-07-01_03-00 (1).parquet", (None, None, None, None)),
        ("manual_price_lgo_202507260000.parquet", (None, None, None, None)),
        ("price_90_days_X_2025-02-30_03-00.parquet", (None, None, None, None)),
        ("price_90_days__2025-07-01_03-00.parquet", (None, None, None, None)),
    ],
)
def test_parse_snapshot_name(spark, name, expected):
    r = one(spark, parse_snapshot_name("v"), name)
    assert (r["kind"], r["days"], r["symbol"], r["snapshot_ts"]) == expected


def test_snapshot_names_round_trip(spark):
    ts = F.to_timestamp(F.lit("2024-09-12 00:31:00"))
    made = snapshot_name(F.lit("price"), F.lit(90), F.col("v"), ts)
    assert one(spark, made, "SHIB") == "price_90_days_SHIB_2024-09-12_00-31.parquet"
    assert one(spark, parse_snapshot_name(made)["symbol"], "SHIB") == "SHIB"
    assert one(spark, quote_snapshot_minute("v"), "crypto_data_2025-11-03_03-34.parquet") == dt.datetime(2025, 11, 3, 3, 34)
    assert one(spark, quote_snapshot_minute("v"), "crypto_data_2025-11-03_03-34 (1).parquet") is None


def test_path_segments(spark):
    path = "/data/lake/history/price_90_days_X_2025-07-01_03-00.parquet/part-00000.snappy.parquet"
    assert one(spark, dir_name("v"), path) == "price_90_days_X_2025-07-01_03-00.parquet"
    assert one(spark, parent_dir("v"), path) == "/data/lake/history/price_90_days_X_2025-07-01_03-00.parquet"
    assert one(spark, dir_name("v"), "no-slash") == ""


def test_to_samples_unpivots_measures(spark):
    from tickerlake.operators.store import to_samples

    wide = spark.createDataFrame([("A", 1, 2.0, None)], "symbol string, ts_s bigint, price double, ma double")
    long = to_samples(wide, ["symbol", "ts_s"], {"price": "90_DAYS_PRICE", "ma": "90_DAYS_MOVING_AVERAGE_4D"})
    assert sorted((r.metric, r.value) for r in long.collect()) == [("90_DAYS_MOVING_AVERAGE_4D", None), ("90_DAYS_PRICE", 2.0)]
