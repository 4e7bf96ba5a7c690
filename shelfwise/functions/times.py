"""Numeric conversions for `timestamp_ntz` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECONDS_PER_UNIT = {
    "second": 10**6,
    "minute": 60 * 10**6,
    "hour": 3600 * 10**6,
    "day": 86400 * 10**6,
}


def to_epoch_micros(ts_col: str) -> Column:
    """Convert a `timestamp_ntz` column to microseconds since the Unix epoch."""
    hours = F.unix_date(F.col(ts_col).cast("date")).cast("long") * 24 + F.hour(ts_col)
    micros_in_minute = (
        F.extract(F.lit("SECOND"), ts_col) * MICROSECONDS_PER_UNIT["second"]
    ).cast("long")
    return (hours * 60 + F.minute(ts_col)) * MICROSECONDS_PER_UNIT[
        "minute"
    ] + micros_in_minute


def to_time_bucket(micros_col: str, unit: str) -> Column:
    """Return the index of the hour, day or other `unit` bucket for a `to_epoch_micros` column."""
    return F.expr(
        f"({micros_col} - pmod({micros_col}, {MICROSECONDS_PER_UNIT[unit]})) DIV {MICROSECONDS_PER_UNIT[unit]}"
    )
