"""The serving store: a write log of ``(key, ts_s, value)`` samples and its reads.

The store is kept as an append-only log (``store_writes``: ``write_id, key,
ts_s, value, written_at``). Its logical content is one value per
``(key, ts_s)``: the first non-null write by ``(written_at, write_id)``.
Hourly reloads resend 90 days of samples and two live scrapes share each
minute, so duplicates are the norm; first-write-wins keeps warm indicator
values from being replaced by the partial frames of a later snapshot.

The reduction is an aggregate with ``min_by``, which Spark combines
map-side before the shuffle, so a hot key costs no more than its distinct
timestamps. Range reads filter on ``key`` and ``ts_s`` before reducing; both
predicates reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.naming import key_metric, key_symbol, series_key

# Widest epoch-second range; reads default to all of it.
MIN_TS = -(2**63)
MAX_TS = 2**63 - 1


def valid_writes(writes: DataFrame) -> DataFrame:
    return writes.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def first_writes(writes: DataFrame, with_count: bool = False) -> DataFrame:
    """One row per ``(key, ts_s)``: the value of the first write by ``(written_at, write_id)``."""
    order = F.struct("written_at", "write_id")
    aggs = [F.min_by("value", order).alias("value")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("writes"))
    return valid_writes(writes).groupBy("key", "ts_s").agg(*aggs)


def dedupe_samples(writes: DataFrame) -> DataFrame:
    """The store's logical content with ``metric``, ``symbol`` and the write count.

    Keys without ``:`` give ``metric = key`` and a null symbol; ``ts_s`` is
    taken as stored.
    """
    s = first_writes(writes, with_count=True)
    return s.select(
        "key",
        key_metric("key").alias("metric"),
        key_symbol("key").alias("symbol"),
        "ts_s",
        "value",
        "writes",
    )


def store_samples(writes: DataFrame, keys: Column | None = None, start: int = MIN_TS, end: int = MAX_TS) -> DataFrame:
    """Long samples ``metric, symbol, ts_s, value`` of the store.

    ``keys`` is an optional predicate on the ``key`` column applied before the
    reduction (with the time range), so only the requested series are read.
    Keys without ``:`` are ignored.
    """
    w = writes.where(F.col("ts_s").between(F.lit(start), F.lit(end)))
    if keys is not None:
        w = w.where(keys)
    s = first_writes(w).where(F.instr("key", ":") > 0)
    return s.select(key_metric("key").alias("metric"), key_symbol("key").alias("symbol"), "ts_s", "value")


def keys_for(prefixes: Iterable[str], symbols: Iterable[str]) -> list[str]:
    return [f"{p}:{s}" for p in prefixes for s in symbols]


def series_range(writes: DataFrame, metric: str, symbols: Sequence[str], start: int = MIN_TS, end: int = MAX_TS) -> DataFrame:
    """Samples of one metric for the listed symbols with ``start <= ts_s <= end``.

    The key list becomes an ``IN`` predicate pushed into the scan.
    """
    keys = keys_for([metric], symbols)
    return store_samples(writes, F.col("key").isin(keys), start, end)


def series_range_for(writes: DataFrame, metric: str, symbols: DataFrame, start: int = MIN_TS, end: int = MAX_TS) -> DataFrame:
    """:func:`series_range` with the symbols given as a DataFrame column ``symbol``."""
    wanted = symbols.select(series_key(F.lit(metric), F.col("symbol")).alias("key")).distinct()
    w = writes.where(F.col("ts_s").between(F.lit(start), F.lit(end))).join(wanted, "key", "left_semi")
    s = first_writes(w)
    return s.select(key_metric("key").alias("metric"), key_symbol("key").alias("symbol"), "ts_s", "value")


def point(ts: str = "ts_s", value: str = "value") -> Column:
    return F.struct(F.col(ts).cast("bigint").alias("ts_s"), F.col(value).cast("double").alias("value"))


def collect_points(samples: DataFrame, keys: Sequence[str] = ("metric", "symbol")) -> DataFrame:
    """One row per series: ``n`` and ``points`` sorted by time.

    A series' points become one array by definition; it is built from the
    already-reduced samples, one per timestamp.
    """
    return samples.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(point())).alias("points")
    )


def ordered_series(samples: DataFrame) -> DataFrame:
    """Samples sorted by ``(metric, symbol, ts_s)``: the order charts draw lines in.

    A range-partitioned global sort; each output partition holds a
    contiguous range of series.
    """
    return samples.orderBy("metric", "symbol", "ts_s")


def view(
    writes: DataFrame,
    series: dict[str, str],
    symbols: Sequence[str] | DataFrame,
    start: int = MIN_TS,
    end: int = MAX_TS,
) -> DataFrame:
    """Dashboard read: per requested symbol, one sorted point list per named series.

    ``series`` maps output column to key prefix. Symbols with no point in
    range among these series give no row; a series without points gives an
    empty list.
    """
    prefixes = list(series.values())
    w = writes.where(F.col("ts_s").between(F.lit(start), F.lit(end)))
    if isinstance(symbols, DataFrame):
        wanted = symbols.select(F.explode(F.array(*[series_key(F.lit(p), F.col("symbol")) for p in prefixes])).alias("key"))
        w = w.join(wanted.distinct(), "key", "left_semi")
    else:
        w = w.where(F.col("key").isin(keys_for(prefixes, symbols)))
    s = first_writes(w).select(key_metric("key").alias("metric"), key_symbol("key").alias("symbol"), "ts_s", "value")
    aggs = [
        F.sort_array(F.collect_list(F.when(F.col("metric") == prefix, point()))).alias(name)
        for name, prefix in series.items()
    ]
    return s.groupBy("symbol").agg(*aggs)


def to_samples(wide: DataFrame, ids: Sequence[str], metrics: dict[str, str]) -> DataFrame:
    """Split a wide frame into long ``(…ids, metric, value)`` rows, one per measure.

    ``metrics`` maps a column of ``wide`` to its metric name (store prefix).
    """
    renamed = wide.select(*ids, *[F.col(c).alias(m) for c, m in metrics.items()])
    return renamed.unpivot(list(ids), list(metrics.values()), "metric", "value")
