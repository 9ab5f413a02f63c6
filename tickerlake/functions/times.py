"""Time parsing and formatting for scrape times, minutes and epoch values.

Scrapers stamp quotes as ``yyyy-MM-dd HH-mm-ss`` (hyphens in the time); the
serving store keys samples by epoch seconds. All of these assume the session
time zone is UTC (see :func:`tickerlake.session.ensure_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.functions._util import as_col

# Wire format of scrape times.
EXTRACTION_TIME_FORMAT = "yyyy-MM-dd HH-mm-ss"
# Minute stamp used in snapshot file names.
FILE_STAMP_FORMAT = "yyyy-MM-dd_HH-mm"


def parse_extraction_time(c) -> Column:
    """``2024-09-12 00-31-45`` to a timestamp; any other shape gives null."""
    return F.try_to_timestamp(as_col(c), F.lit(EXTRACTION_TIME_FORMAT))


def format_extraction_time(c) -> Column:
    """A timestamp rendered in the scrape wire format."""
    return F.date_format(as_col(c), EXTRACTION_TIME_FORMAT)


def floor_minute(c) -> Column:
    """Truncate a timestamp to its minute."""
    return F.date_trunc("minute", as_col(c))


def to_epoch_seconds(c) -> Column:
    """Timestamp to whole epoch seconds."""
    return F.unix_seconds(as_col(c))


def from_epoch_seconds(c) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(as_col(c))


def minute_epoch_seconds(c) -> Column:
    """Epoch seconds of a timestamp floored to the minute (the live-sample key)."""
    return to_epoch_seconds(floor_minute(c))

