"""Declared schemas of the landed tables and of the wire formats.

Every read states its schema: a missing column or a changed type fails the
job at the read instead of producing silently wrong rows.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, TS = StringType(), LongType(), DoubleType(), TimestampType()

ASSETS = _s(("asset_id", S), ("name", S), ("symbol", S))
TICKERS = _s(("ticker", S), ("symbol", S))
KNOWN_ASSETS = _s(("symbol", S), ("name", S))
SERIES_CATALOG = _s(("key", S), ("metric", S), ("symbol", S), ("labels", MapType(S, S, True)))
SNAPSHOT_POINTS = _s(("file_path", S), ("file_modified", TS), ("timestamp", L), ("price", D), ("volume", D))
CHART_PAYLOADS = _s(("asset_id", S), ("snapshot_ts", TS), ("body", S))
QUOTE_PAGES = _s(("page_id", L), ("fetched_at", TS), ("url", S), ("html", S))
QUOTE_PACKETS = _s(("packet_id", L), ("received_at", TS), ("line", S))
QUOTE_SNAPSHOTS = _s(
    ("file_path", S),
    ("file_modified", TS),
    ("acronym", S),
    ("name", S),
    ("currency", S),
    ("price", S),
    ("change", S),
    ("change_percentage", S),
    ("market_cap", S),
    ("volume", S),
    ("circulating_supply", S),
    ("extraction_time", S),
)
LOAD_LEDGER = _s(("file_name", S), ("status", S))
MINUTE_BARS = _s(("ticker", S), ("ts", TS), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D))
STORE_WRITES = _s(("write_id", L), ("key", S), ("ts_s", L), ("value", D), ("written_at", TS))

TABLES: dict[str, StructType] = {
    "assets": ASSETS,
    "tickers": TICKERS,
    "known_assets": KNOWN_ASSETS,
    "series_catalog": SERIES_CATALOG,
    "snapshot_points": SNAPSHOT_POINTS,
    "chart_payloads": CHART_PAYLOADS,
    "quote_pages": QUOTE_PAGES,
    "quote_packets": QUOTE_PACKETS,
    "quote_snapshots": QUOTE_SNAPSHOTS,
    "load_ledger": LOAD_LEDGER,
    "minute_bars": MINUTE_BARS,
    "store_writes": STORE_WRITES,
}

# Five strings of one live quote as the feed sends them.
LIVE_QUOTE = _s(("acronym", S), ("name", S), ("price", S), ("volume", S), ("extraction_time", S))
# The two lists of a market-chart payload, each element kept as JSON text.
CHART_BODY = _s(("prices", ArrayType(S)), ("total_volumes", ArrayType(S)))
# Long form of stored samples.
SAMPLES = _s(("metric", S), ("symbol", S), ("ts_s", L), ("value", D))
POINT = _s(("ts_s", L), ("value", D))
