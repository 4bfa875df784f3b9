"""Expressions for ad-click log lines: ``<epoch ms> <area> <city> <userid> <adid>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS = ["area", "city", "userid", "adid"]
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"

# Largest |epoch ms| whose microsecond value still fits a Spark timestamp.
_MAX_MS = 9_223_372_036_854_775
_DAY_MS = 86_400_000


def line_fields(value: Column) -> Column:
    """Split on single spaces, keeping empty fields between adjacent spaces."""
    return F.split(value, " ", -1)


def epoch_ms(first_field: Column) -> Column:
    """A base-10 64-bit integer with an optional leading minus, else NULL."""
    return F.when(F.regexp_like(first_field, F.lit(r"\A-?[0-9]+\z")), first_field.try_cast("bigint"))


def reject_reason(value: Column) -> Column:
    """NULL for a parseable line, else why it is rejected."""
    parts = line_fields(value)
    return F.when(F.size(parts) < 5, F.lit(TOO_FEW_FIELDS)).when(
        epoch_ms(F.get(parts, 0)).isNull(), F.lit(BAD_TIMESTAMP)
    )


def millis_to_time(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; values outside the timestamp range give NULL."""
    return F.when(ms.between(-_MAX_MS, _MAX_MS), F.timestamp_millis(ms))


def event_day(event_time: Column, tz: str) -> Column:
    """Calendar day of an instant in the IANA zone ``tz`` (UTC session).

    Near the ends of the timestamp range the shift to the zone is made two days
    further in, where it cannot overflow.
    """
    ms = F.unix_millis(event_time)
    inward = F.when(ms > _MAX_MS - 2 * _DAY_MS, -2).when(ms < 2 * _DAY_MS - _MAX_MS, 2).otherwise(0)
    safe = F.timestamp_millis(ms + inward * _DAY_MS)
    return F.date_sub(F.to_date(F.from_utc_timestamp(safe, tz)), inward)


def format_line(ms: Column, area: Column, city: Column, userid: Column, adid: Column) -> Column:
    """The inverse of parsing: fields joined by single spaces."""
    return F.concat_ws(" ", ms.cast("string"), area, city, userid, adid)


def round_trips(*fields: Column) -> Column:
    """True when every field is filled and free of spaces, so parsing gives it back."""
    ok = F.lit(True)
    for f in fields:
        ok = ok & f.isNotNull() & (f != F.lit("")) & ~F.contains(f, F.lit(" "))
    return ok
