"""File-name and series-key conventions.

History snapshots are directories named
``<kind>_<days>_days_<SYMBOL>_<yyyy-MM-dd_HH-mm>.<ext>`` holding Spark part
files; quote snapshots are ``crypto_data_<yyyy-MM-dd_HH-mm>.parquet``. Store
series are keyed ``<METRIC>:<SYMBOL>``. These helpers build and take apart
those names with regular expressions evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.functions._util import as_col
from tickerlake.functions.times import FILE_STAMP_FORMAT

# History snapshot directory name: kind, days, symbol (spaces kept), minute stamp, extension.
HISTORY_NAME = (
    r"^(price|volume)_([0-9]+)_days_(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.({ext})$"
)
# Quote snapshot directory name: fixed prefix and minute stamp.
QUOTE_NAME = r"^crypto_data_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.parquet$"
QUOTE_PREFIX = "crypto_data"


def last_segment(path) -> Column:
    """The text after the last ``/``."""
    return F.substring_index(as_col(path), "/", -1)


def original_path(path) -> Column:
    """A file's path as it was named: file metadata gives it percent-encoded."""
    return F.url_decode(F.replace(as_col(path), F.lit("+"), F.lit("%2B")))


def parent_dir(path) -> Column:
    """The path without its last ``/`` segment (empty when there is no ``/``)."""
    p = as_col(path)
    keep = F.length(p) - F.length(F.substring_index(p, "/", -1)) - 1
    return F.when(F.instr(p, "/") > 0, F.substring(p, F.lit(1), keep)).otherwise(F.lit(""))


def dir_name(path) -> Column:
    """The segment just above the last one: a part file's snapshot directory.

    Plain string splits, not a regular expression: an unanchored pattern
    would rescan the path from every position.
    """
    p = as_col(path)
    return F.when(F.instr(p, "/") > 0, F.substring_index(F.substring_index(p, "/", -2), "/", 1)).otherwise(F.lit(""))


def _history_parts(n: Column) -> tuple[Column, Column, Column, Column]:
    """Kind, days text, symbol and minute stamp of a well-formed history name, cut by position."""
    kind = F.substring_index(n, "_", 1)
    days_text = F.substring_index(F.substring_index(n, "_", 2), "_", -1)
    ext_len = F.length(F.substring_index(n, ".", -1))
    # "<kind>_<days>_days_" is followed by the symbol; "_<yyyy-MM-dd_HH-mm>.<ext>" ends the name.
    head = F.length(kind) + F.length(days_text) + F.lit(7)
    stamp_start = F.length(n) - ext_len - F.lit(16)
    stamp = F.substring(n, stamp_start, F.lit(16))
    symbol = F.substring(n, head + 1, stamp_start - head - 2)
    return kind, days_text, symbol, stamp


def snapshot_minute(name, extensions: tuple[str, ...] = ("parquet", "csv")) -> Column:
    """The minute a history name states; null unless the whole name is well-formed.

    One regular-expression test validates the shape (case-sensitive), then
    the stamp is parsed, so invalid dates and times are null too.
    """
    n = as_col(name)
    pattern = HISTORY_NAME.replace("{ext}", "|".join(extensions))
    stamp = _history_parts(n)[3]
    return F.when(n.rlike(pattern), F.try_to_timestamp(stamp, F.lit(FILE_STAMP_FORMAT)))


def snapshot_fields(name) -> dict[str, Column]:
    """``kind``, ``days`` and ``symbol`` of a name already known to be well-formed."""
    kind, days_text, symbol, _ = _history_parts(as_col(name))
    return {"kind": kind, "days": days_text.try_cast("int"), "symbol": symbol}


def with_history_identity(df, name: str = "name", extensions: tuple[str, ...] = ("parquet", "csv")):
    """Add ``kind, days, symbol, snapshot_ts`` parsed from the ``name`` column.

    The minute is computed once per row in its own projection; the other
    fields are cheap positional cuts, nulled for ill-formed names.
    """
    df = df.withColumn("snapshot_ts", snapshot_minute(F.col(name), extensions))
    ok = F.col("snapshot_ts").isNotNull()
    return df.select(
        *[c for c in df.columns if c != "snapshot_ts"],
        *[F.when(ok, c).alias(k) for k, c in snapshot_fields(F.col(name)).items()],
        "snapshot_ts",
    )


def parse_snapshot_name(name, extensions: tuple[str, ...] = ("parquet", "csv")) -> Column:
    """Recover ``kind``, ``days``, ``symbol`` and ``snapshot_ts`` from a history name.

    Returns a struct whose four fields are all null unless the name matches
    the pattern exactly (case-sensitive) and its date and time are valid.
    For whole tables prefer :func:`with_history_identity`, which evaluates
    the validity test once per row.
    """
    n = as_col(name)
    ts = snapshot_minute(n, extensions)
    ok = ts.isNotNull()
    fields = snapshot_fields(n)
    return F.struct(*[F.when(ok, c).alias(k) for k, c in fields.items()], ts.alias("snapshot_ts"))


def snapshot_name(kind, days, symbol, ts, ext: str = "parquet") -> Column:
    """``<kind>_<days>_days_<SYMBOL>_<yyyy-MM-dd_HH-mm>.<ext>``."""
    return F.format_string(
        f"%s_%d_days_%s_%s.{ext}",
        as_col(kind),
        as_col(days),
        as_col(symbol),
        F.date_format(as_col(ts), FILE_STAMP_FORMAT),
    )


def quote_snapshot_name(ts) -> Column:
    """``crypto_data_<yyyy-MM-dd_HH-mm>.parquet`` for a scrape time."""
    return F.format_string(f"{QUOTE_PREFIX}_%s.parquet", F.date_format(as_col(ts), FILE_STAMP_FORMAT))


def quote_snapshot_minute(file_name) -> Column:
    """The minute a quote snapshot's name states, or null for other names."""
    n = as_col(file_name)
    return F.when(n.rlike(QUOTE_NAME), F.try_to_timestamp(F.regexp_extract(n, QUOTE_NAME, 1), F.lit(FILE_STAMP_FORMAT)))


def snapshot_identity(path) -> Column:
    """Struct of a quote snapshot's ``file_name`` and the ``minute`` it states."""
    name = dir_name(path)
    return F.struct(name.alias("file_name"), quote_snapshot_minute(name).alias("minute"))


def series_key(metric, symbol) -> Column:
    """``<METRIC>:<SYMBOL>``; a null part gives a null key."""
    return F.concat(as_col(metric), F.lit(":"), as_col(symbol))


def key_metric(key) -> Column:
    """The key before its first ``:`` (the whole key when it has none)."""
    return F.substring_index(as_col(key), ":", 1)


def key_symbol(key) -> Column:
    """The key after its first ``:``; null when it has none."""
    k = as_col(key)
    return F.when(F.instr(k, ":") > 0, F.regexp_extract(k, r"(?s)^[^:]*:(.*)$", 1))
