"""Trailing-row indicators: moving means, sample deviations, Bollinger bands.

Every frame counts rows, trails, and includes the current row, so
``preceding=n`` averages n + 1 rows and ignores gaps in time. A null value
keeps its place in the frame but is skipped by the aggregates; the deviation
is the sample form and is 0 where fewer than two values exist.

Two physical shapes are offered:

* :func:`moving_avg`, :func:`moving_stddev` and :func:`bollinger` run one
  window over ``keys``. Use them when a key's rows are bounded (for example
  one history snapshot, at most a few thousand points).
* :func:`chunked_trailing` splits each key's rows into ordered chunks (for
  example one day each) and copies the ``preceding`` rows before each chunk
  into it, so a single very large key (one asset holding a third of all rows)
  still spreads over many tasks. Results equal the single window exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import shuffle_partitions

# Frame sizes, as rows before the current one: four days and one week of hourly points.
PRECEDING_4D = 96
PRECEDING_WEEK = 168
# Short frames of the quote loader: 6, 11 and 31 quotes.
SHORT_PRECEDING = (5, 10, 30)


#: Moments of no rows, for look-ups before a key's first row.
_NONE = "named_struct('n', 0D, 'total', 0D, 'mean', 0D, 'm2', 0D)"


def _joined(df: DataFrame, parts: Sequence[Column], name: str) -> DataFrame:
    """Add the moments of several runs of rows together as column ``name``.

    Moments are a struct of ``n`` values, their ``total`` and ``mean``, and
    ``m2``, the sum of squared distances from the mean.
    """
    columns = [f"_part{i}" for i in range(len(parts))]
    df = df.select("*", *[p.alias(c) for p, c in zip(parts, columns, strict=True)])
    runs = [F.col(c) for c in columns]
    near = F.lit(0.0)
    for r in runs:
        near = F.when(r["n"] > 0, r["mean"]).otherwise(near)
    df = df.withColumn("_n", sum(r["n"] for r in runs)).withColumn("_near", near)
    # distances from a mean nearby keep equal values exactly without deviation
    df = df.withColumn("_mean", F.col("_near") + sum(r["n"] * (r["mean"] - F.col("_near")) for r in runs) / F.greatest("_n", F.lit(1.0)))
    apart = sum(r["n"] * (r["mean"] - F.col("_mean")) * (r["mean"] - F.col("_mean")) for r in runs)
    moments = F.struct(
        F.col("_n").alias("n"), sum(r["total"] for r in runs).alias("total"), F.col("_mean").alias("mean"), (sum(r["m2"] for r in runs) + apart).alias("m2")
    )
    return df.withColumn(name, moments).drop(*columns, "_n", "_near", "_mean")


def trailing_moments(df: DataFrame, value: str, keys: Sequence[str], order: Sequence, frames: dict[str, int]) -> DataFrame:
    """Add mean ``ma_<name>`` and sample deviation ``sd_<name>`` over each of the ``frames``.

    A frame is put together from runs of 1, 4, 16, ... rows, and each run from
    four shorter ones, so a row costs a few look-ups where a sliding
    aggregate would go through its whole frame again. All look-ups share one
    partitioning and one sort.
    """
    along = Window.partitionBy(*keys).orderBy(*order)
    v = F.col(value).cast("double")
    known = F.coalesce(v, F.lit(0.0))
    one = F.struct(F.when(v.isNull(), 0.0).otherwise(1.0).alias("n"), known.alias("total"), known.alias("mean"), F.lit(0.0).alias("m2"))
    runs = {1: "_run1"}
    out = df.withColumn("_run1", one)
    before = lambda run, rows: F.expr(f"lag({run}, {rows}, {_NONE})").over(along) if rows else F.col(run)
    while 4 * max(runs) <= max(frames.values()) + 1:
        size = max(runs)
        out = _joined(out, [before(runs[size], i * size) for i in range(4)], f"_run{4 * size}")
        runs[4 * size] = f"_run{4 * size}"
    for name, preceding in frames.items():
        parts, done = [], 0
        for size in sorted(runs, reverse=True):
            while done + size <= preceding + 1:
                parts.append(before(runs[size], done))
                done += size
        out = _joined(out, parts, f"_frame_{name}")
    columns = []
    for name in frames:
        m = F.col(f"_frame_{name}")
        columns += [
            F.when(m["n"] > 0, m["total"] / m["n"]).alias(f"ma_{name}"),
            F.when(m["n"] > 1, F.sqrt(m["m2"] / (m["n"] - 1))).otherwise(0.0).alias(f"sd_{name}"),
        ]
    return out.select(*df.columns, *columns)


def moving_avg(df: DataFrame, value: str, keys: Sequence[str], order: Sequence, preceding: int, out: str = "ma") -> DataFrame:
    """Mean of ``value`` over the row and up to ``preceding`` rows before it."""
    return trailing_moments(df, value, keys, order, {"": preceding}).drop("sd_").withColumnRenamed("ma_", out)


def moving_stddev(
    df: DataFrame, value: str, keys: Sequence[str], order: Sequence, preceding: int, out: str = "sd"
) -> DataFrame:
    """Sample deviation of ``value`` over the frame; 0 where undefined."""
    return trailing_moments(df, value, keys, order, {"": preceding}).drop("ma_").withColumnRenamed("sd_", out)


def bollinger(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    order: Sequence,
    preceding: int,
    k: float = 2.0,
    names: tuple[str, str, str, str] = ("ma", "sd", "upper_band", "lower_band"),
) -> DataFrame:
    """Mean ± k sample deviations over the frame; the lower band may be negative."""
    found = bollinger_frames(df, value, keys, order, {"": preceding}, k)
    return found.withColumnsRenamed(dict(zip(("ma_", "sd_", "upper_", "lower_"), names, strict=True)))


def bollinger_frames(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    order: Sequence,
    frames: dict[str, int],
    k: float = 2.0,
) -> DataFrame:
    """Mean, deviation and both bands for several frame sizes in one pass."""
    out = trailing_moments(df, value, keys, order, frames)
    for suffix in frames:
        ma, sd = F.col(f"ma_{suffix}"), F.col(f"sd_{suffix}")
        out = out.withColumn(f"upper_{suffix}", ma + F.lit(k) * sd).withColumn(f"lower_{suffix}", ma - F.lit(k) * sd)
    return out


# Presets over history prices, partitioned per snapshot.
SNAPSHOT_KEYS = ("symbol", "days", "snapshot_ts")
SNAPSHOT_ORDER = ("ts_ms",)


def moving_avg_4d(prices: DataFrame, keys=SNAPSHOT_KEYS, order=SNAPSHOT_ORDER) -> DataFrame:
    return moving_avg(prices, "price", keys, order, PRECEDING_4D, out="ma_4d")


def moving_avg_week(prices: DataFrame, keys=SNAPSHOT_KEYS, order=SNAPSHOT_ORDER) -> DataFrame:
    return moving_avg(prices, "price", keys, order, PRECEDING_WEEK, out="ma_week")


def moving_stddev_4d(prices: DataFrame, keys=SNAPSHOT_KEYS, order=SNAPSHOT_ORDER) -> DataFrame:
    return moving_stddev(prices, "price", keys, order, PRECEDING_4D, out="sd_4d")


def moving_stddev_week(prices: DataFrame, keys=SNAPSHOT_KEYS, order=SNAPSHOT_ORDER) -> DataFrame:
    return moving_stddev(prices, "price", keys, order, PRECEDING_WEEK, out="sd_week")


def bollinger_4d(prices: DataFrame, keys=SNAPSHOT_KEYS, order=SNAPSHOT_ORDER) -> DataFrame:
    return bollinger(prices, "price", keys, order, PRECEDING_4D)


def bollinger_week(prices: DataFrame, keys=SNAPSHOT_KEYS, order=SNAPSHOT_ORDER) -> DataFrame:
    return bollinger(prices, "price", keys, order, PRECEDING_WEEK)


def chunked_trailing(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    preceding: int,
    outputs: Callable[[Callable[[int], object]], dict[str, Column]],
    dedupe: bool = False,
) -> DataFrame:
    """Trailing-row window functions over keys of any size.

    ``chunk`` must be non-decreasing along ``order`` within a key (a day or
    hour of the ordering time). Each key's rows are cut into chunks; every
    chunk receives, as read-only halo rows, the ``preceding`` rows that come
    before its first row (which may span several earlier chunks). The
    window then runs per ``(key, chunk)`` and halo rows are dropped, so the
    result equals one window over the whole key.

    Plan: the rows are shuffled once by ``(key, chunk)``. The halo comes
    from the last ``preceding`` rows of every chunk only (a small set): in
    one window over those candidates, the first candidate of each chunk
    collects the ``preceding`` candidates before it, which are exactly the
    rows before the chunk. Halo rows are shuffled to their chunk and
    unioned with the already partitioned rows, so the final window adds no
    exchange of the full data. ``dedupe`` drops exact repeated rows inside
    the same shuffle.

    ``outputs`` receives a function ``w(n)`` giving the window of the row and
    ``n <= preceding`` rows before it, and returns the columns to add.
    """
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    part = keys + ["_chunk"]
    n = shuffle_partitions(df.sparkSession)
    base = df.withColumn("_chunk", chunk).repartition(n, *[F.col(c) for c in part])
    if dedupe:
        base = base.dropDuplicates()
    cols = list(base.columns)

    # The last ``preceding`` rows of each chunk are the only possible halo rows.
    from_end = Window.partitionBy(*part).orderBy(*[c.desc() for c in order_cols])
    candidates = base.withColumn("_after", F.row_number().over(from_end) - 1).where(F.col("_after") < preceding)
    along = Window.partitionBy(*keys).orderBy("_chunk", *order_cols)
    before = F.collect_list(F.struct(*[F.col(c) for c in cols])).over(along.rowsBetween(-preceding, -1))
    previous_chunk = F.lag("_chunk").over(along)
    heads = candidates.select(
        F.col("_chunk").alias("_target"),
        before.alias("_before"),
        (previous_chunk.isNull() | (previous_chunk != F.col("_chunk"))).alias("_first"),
    ).where(F.col("_first"))
    halo = (
        heads.select("_target", F.explode("_before").alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in cols if c != "_chunk"], F.col("_target").alias("_chunk"))
        .select(*cols)
        .withColumn("_halo", F.lit(True))
        .repartition(n, *[F.col(c) for c in part])
    )
    rows = base.withColumn("_halo", F.lit(False)).unionByName(halo)

    win = Window.partitionBy(*part).orderBy(*order_cols)

    def w(n: int):
        if n > preceding:
            raise ValueError(f"frame of {n} preceding rows exceeds the halo of {preceding}")
        return win.rowsBetween(-n, Window.currentRow)

    out = rows.select("*", *[c.alias(name) for name, c in outputs(w).items()])
    return out.where(~F.col("_halo")).drop("_chunk", "_halo")


def short_moving_avgs(
    quotes: DataFrame,
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = ("ts",),
    chunk: Column | None = None,
    value: str = "price",
    preceding: Sequence[int] = SHORT_PRECEDING,
    dedupe: bool = False,
) -> DataFrame:
    """Means over 6, 11 and 31 rows per key (``ma_5``, ``ma_10``, ``ma_30``).

    Rows are chunked by the day of the first ordering column unless another
    ``chunk`` is given, so hot keys do not run in one task.
    """
    chunk = chunk if chunk is not None else F.date_trunc("day", F.col(order[0]))
    longest = max(preceding)
    return chunked_trailing(
        quotes,
        keys,
        order,
        chunk,
        longest,
        lambda w: {f"ma_{n}": F.avg(value).over(w(n)) for n in preceding},
        dedupe=dedupe,
    )
