"""Numeric parsing of scraped display strings, and measure casts.

Scraped prices and volumes arrive as display text such as ``"57,123.45"``,
``"31.2B"`` or ``"--"``. These helpers turn them into doubles with built-in
expressions only, so they stay inside whole-stage code generation. Anything
that does not match the expected shape becomes null instead of failing the
job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.functions._util import as_col

# Unsigned plain number: digits with an optional fraction.
UNSIGNED_NUMBER = r"^[0-9]+(\.[0-9]+)?$"
# Signed plain number: optional sign, digits, optional fraction.
SIGNED_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Magnitude suffixes of scraped volumes and market caps, as powers of ten.
MAGNITUDE_SUFFIXES = {"M": 6, "B": 9, "T": 12}

# Decimal type wide enough for the number before a suffix; times 10^12 it
# still fits decimal(38, 10), so the product is exact before the final cast.
_MANTISSA = "decimal(24,10)"


def _strip_commas(c: Column) -> Column:
    return F.regexp_replace(c, ",", "")


def parse_price(c) -> Column:
    """Commas removed, then digits with an optional fraction, else null."""
    s = _strip_commas(as_col(c))
    return F.when(s.rlike(UNSIGNED_NUMBER), s.try_cast("double"))


def parse_signed_number(c) -> Column:
    """Commas removed, then an optional sign, digits and optional fraction."""
    s = _strip_commas(as_col(c))
    return F.when(s.rlike(SIGNED_NUMBER), s.try_cast("double"))


def parse_percentage(c) -> Column:
    """``(+0.21%)`` to 0.21: surrounding parentheses and final ``%`` removed."""
    s = as_col(c)
    s = F.regexp_replace(s, r"^\((.*)\)$", "$1")
    s = F.regexp_replace(s, r"%$", "")
    return parse_signed_number(s)


def _scaled(c: Column, plain_pattern: str) -> Column:
    """Exact decimal value of ``<number><M|B|T>``, null when the shape is wrong."""
    suffix = F.substring(c, -1, 1)
    body = F.regexp_extract(c, r"^(.*)[MBT]$", 1)
    factor = F.when(suffix == "M", F.lit(10**6)).when(suffix == "B", F.lit(10**9)).when(suffix == "T", F.lit(10**12))
    exact = body.try_cast(_MANTISSA) * factor.cast("decimal(13,0)")
    return F.when(body.rlike(plain_pattern), exact.cast("double"))


def parse_magnitude(c, signed: bool = False) -> Column:
    """A final upper-case M, B or T scales the plain number before it.

    The number before the suffix may not contain commas (``1,234.5M`` is
    null); lower-case suffixes and ``K`` are not magnitudes. Without a suffix
    the text is read like a price (or a signed number when ``signed``).
    The multiplication is done in exact decimal, then cast to double, so
    ``1.001B`` is exactly 1001000000.
    """
    s = as_col(c)
    pattern = SIGNED_NUMBER if signed else UNSIGNED_NUMBER
    plain = parse_signed_number(s) if signed else parse_price(s)
    return F.when(s.rlike(r"[MBT]$"), _scaled(s, pattern)).otherwise(plain)


def millis_to_seconds(c) -> Column:
    """Epoch milliseconds to epoch seconds, flooring (``-1500`` gives ``-2``)."""
    return F.floor(as_col(c) / F.lit(1000)).cast("bigint")


def fill_indicator(c, fallback) -> Column:
    """A missing indicator value takes the fallback (price for a mean, 0 for a deviation)."""
    fb = F.lit(fallback) if isinstance(fallback, (int, float)) else as_col(fallback)
    return F.coalesce(as_col(c), fb)


def cast_measure(c, float32: bool = False) -> Column:
    """Measures are doubles; ``float32`` narrows them to 32 bits on request."""
    return as_col(c).cast("float" if float32 else "double")
