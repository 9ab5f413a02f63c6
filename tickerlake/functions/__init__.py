"""Column → Column functions built from Spark SQL built-ins only."""
from tickerlake.functions.naming import (
    dir_name,
    key_metric,
    key_symbol,
    last_segment,
    parent_dir,
    parse_snapshot_name,
    quote_snapshot_minute,
    quote_snapshot_name,
    series_key,
    snapshot_identity,
    snapshot_name,
)
from tickerlake.functions.numbers import (
    cast_measure,
    fill_indicator,
    millis_to_seconds,
    parse_magnitude,
    parse_percentage,
    parse_price,
    parse_signed_number,
)
from tickerlake.functions.times import (
    floor_minute,
    format_extraction_time,
    from_epoch_seconds,
    minute_epoch_seconds,
    parse_extraction_time,
    to_epoch_seconds,
)

__all__ = [
    "cast_measure",
    "dir_name",
    "fill_indicator",
    "floor_minute",
    "format_extraction_time",
    "from_epoch_seconds",
    "key_metric",
    "key_symbol",
    "last_segment",
    "millis_to_seconds",
    "minute_epoch_seconds",
    "parent_dir",
    "parse_extraction_time",
    "parse_magnitude",
    "parse_percentage",
    "parse_price",
    "parse_signed_number",
    "parse_snapshot_name",
    "quote_snapshot_minute",
    "quote_snapshot_name",
    "series_key",
    "snapshot_name",
    "to_epoch_seconds",
]
