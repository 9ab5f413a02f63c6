"""Saved market-chart payloads: JSON bodies with ``prices`` and ``total_volumes``.

A body is a JSON object whose lists hold ``[epoch_ms, number]`` pairs. Each
list element is parsed as JSON text first, so one odd element (a string, a
three-number list) is skipped while the positions of the others still count.
Parsing runs in the JVM; a body is never shipped to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.encode import without_texts
from tickerlake.schemas import CHART_BODY

# Lists of a payload that become history kinds.
KIND_LISTS = {"price": "prices", "volume": "total_volumes"}

_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# One [number, number or null] pair as Spark re-serialises it.
PAIR = rf"^\[\s*({_NUMBER})\s*,\s*({_NUMBER}|null)\s*\]$"


def is_json_object(c: Column) -> Column:
    """True when the text parses as a JSON object."""
    return F.json_object_keys(c).isNotNull()


def parse_body(body: Column) -> Column:
    """The two lists of a body, each element kept as its JSON text."""
    lists = F.from_json(body, CHART_BODY)
    return F.struct(*[without_texts(lists[f], body, f"$.{f}").alias(f) for f in KIND_LISTS.values()])


def list_is_array(body: Column, field: str) -> Column:
    """True when the body's ``field`` is a JSON array."""
    return F.json_array_length(F.get_json_object(body, f"$.{field}")).isNotNull()


def pair_ms(pair: Column) -> Column:
    return F.regexp_extract(pair, PAIR, 1).try_cast("double").cast("bigint")


def pair_value(pair: Column) -> Column:
    return F.when(F.regexp_extract(pair, PAIR, 2) != "null", F.regexp_extract(pair, PAIR, 2).try_cast("double"))


def explode_market_chart(payloads: DataFrame, keep: tuple[str, ...] = ("asset_id", "snapshot_ts")) -> DataFrame:
    """One row per valid pair of ``prices`` (kind ``price``) and ``total_volumes`` (``volume``).

    Rows whose body is not a JSON object give nothing; a missing or non-list
    field gives no rows of its kind. ``seq`` is the element's 0-based
    position, skipped elements counted. Columns: ``keep`` then
    ``kind, seq, ts_ms, value``.
    """
    parsed = payloads.where(is_json_object(F.col("body"))).select(*keep, parse_body(F.col("body")).alias("_b"))
    lists = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), F.coalesce(F.col(f"_b.{field}"), F.array().cast("array<string>")).alias("items"))
            for kind, field in KIND_LISTS.items()
        ]
    )
    rows = parsed.select(*keep, F.explode(lists).alias("_l")).select(
        *keep, F.col("_l.kind").alias("kind"), F.posexplode("_l.items").alias("seq", "_pair")
    )
    return rows.where(F.col("_pair").rlike(PAIR)).select(
        *keep,
        "kind",
        F.col("seq").cast("bigint").alias("seq"),
        pair_ms(F.col("_pair")).alias("ts_ms"),
        pair_value(F.col("_pair")).alias("value"),
    )


def usable_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads whose body is an object with both lists present as JSON arrays."""
    b = F.col("body")
    return payloads.where(is_json_object(b) & list_is_array(b, "prices") & list_is_array(b, "total_volumes"))


def attach_symbol(payloads: DataFrame, assets: DataFrame, on: str = "asset_id") -> DataFrame:
    """Label rows fetched by provider id with the asset's ``symbol`` and ``name``.

    Inner, exact match. The asset list is a small dimension; Spark's
    adaptive join selection broadcasts it when its measured size allows.
    """
    dim = assets.select(F.col(on), "symbol", "name")
    return payloads.join(dim, on, "inner")


def latest_payload_per_snapshot(labelled: DataFrame) -> DataFrame:
    """Reduce payloads sharing ``(symbol, minute)`` to the latest fetch, then greatest body.

    Adds ``snapshot_ts`` truncated to the minute and keeps the original
    fetch time as ``fetched_at``. Exact repeats collapse to one.
    """
    minute = F.date_trunc("minute", F.col("snapshot_ts"))
    keyed = labelled.select("symbol", minute.alias("minute"), F.struct("snapshot_ts", "body", "asset_id").alias("_p"))
    best = keyed.groupBy("symbol", "minute").agg(F.max("_p").alias("_p"))
    return best.select(
        "symbol",
        F.col("_p.asset_id").alias("asset_id"),
        F.col("minute").alias("snapshot_ts"),
        F.col("_p.snapshot_ts").alias("fetched_at"),
        F.col("_p.body").alias("body"),
    )


def read_payload_documents(spark, path: str) -> DataFrame:
    """Read saved payload files, each one multi-line JSON document, as nested rows (schema inferred)."""
    return spark.read.option("multiLine", True).json(path)
