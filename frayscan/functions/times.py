"""Convert between epoch milliseconds, dates and strings in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The last millisecond of the year 9999.
MAX_EPOCH_MS = 253_402_300_799_999

_ISO_TIME_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def floor_to(ms: Column, step_ms: int) -> Column:
    """Round `ms` down to a multiple of `step_ms`."""
    return ms - F.pmod(ms, F.lit(step_ms))


def utc_date(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int"))


def midnight_ms(day: date) -> int:
    return (day - date(1970, 1, 1)).days * DAY_MS


def format_iso_time(ms: Column) -> Column:
    """Format epoch milliseconds as `YYYY-MM-DDThh:mm:ss.sssZ`."""
    timestamp_ntz = F.timestamp_add(
        "MILLISECOND", ms, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.date_format(timestamp_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def parse_iso_time(text: Column) -> Column:
    """Parse `YYYY-MM-DDThh:mm:ss[.fraction]` followed by `Z`, `+hh:mm` or `-hh:mm` to epoch ms, or null if invalid."""
    wall_clock = F.regexp_replace(text, r"[+-]\d\d:\d\d\z", "Z").try_cast("timestamp")
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    utc_offset = (
        F.when(text.endswith("Z"), 0)
        .when(F.substring(text, -6, 1) == "-", -minutes)
        .otherwise(minutes)
    )
    return F.when(
        text.rlike(_ISO_TIME_PATTERN),
        F.unix_millis(wall_clock) - utc_offset * MINUTE_MS,
    )


def format_seconds(ms: Column) -> Column:
    """Format a non-negative duration in milliseconds as seconds with three decimal places."""
    return (ms.cast("decimal(19,0)") / 1000).cast("decimal(19,3)").cast("string")
