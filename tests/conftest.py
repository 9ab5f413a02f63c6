"""Shared fixtures: one local Spark session, the test-data folder, and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

from tickerlake.session import local_session
from tickerlake.sources.tables import table_path

TABLES = (
    "assets",
    "tickers",
    "known_assets",
    "series_catalog",
    "snapshot_points",
    "chart_payloads",
    "quote_pages",
    "quote_packets",
    "quote_snapshots",
    "load_ledger",
    "minute_bars",
    "store_writes",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(app="tickerlake-tests", cores=4, partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return str(data_dir / "odd")


def normalize(v, top: bool = True):
    """Plain comparable Python values: UTC-naive times, floats, tuples.

    A top-level row becomes a tuple of its values; nested structs and maps
    become sorted ``(name, value)`` tuples, so both engines compare alike.
    """
    if isinstance(v, Row):
        if top:
            return tuple(normalize(x, False) for x in v)
        return tuple(sorted((k, normalize(x, False)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((normalize(k, False), normalize(x, False)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, False) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _sort_key(v):
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan" if math.isnan(v) else f"{v:.6g}")
    return (1, repr(v))


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9):
    a = [normalize(r) for r in actual]
    e = [tuple(normalize(x, False) for x in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert close(x, y, rel), f"row {i} differs:\n  spark:  {str(x)[:600]}\n  duckdb: {str(y)[:600]}"


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()
