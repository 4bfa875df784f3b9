"""Date folder names and stored text forms of action times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_date_partitions(df: DataFrame, ts: str) -> DataFrame:
    """Add ``y`` (yyyy), ``m`` (yyyy-MM, it carries the year) and ``dt`` (yyyy-MM-dd)."""
    return df.withColumns(
        {
            "y": F.date_format(F.col(ts), "yyyy"),
            "m": F.date_format(F.col(ts), "yyyy-MM"),
            "dt": F.date_format(F.col(ts), "yyyy-MM-dd"),
        }
    )


def partition_path(y: Column, m: Column, dt: Column) -> Column:
    return F.format_string("y=%s/m=%s/dt=%s", y, m, dt)


def format_action_times(df: DataFrame, ts: str, tz: str = "UTC") -> DataFrame:
    """Render instants as the stored ``date`` and ``action_time`` text in the zone ``tz``; null outside the years 1 to 9999."""
    near = F.when(F.unix_millis(ts).between(-62_135_700_000_000, 253_402_400_000_000), F.from_utc_timestamp(ts, tz))
    local = F.when(F.year(near).between(1, 9999), near)
    return df.withColumns({"date": F.date_format(local, "yyyy-MM-dd"), "action_time": F.date_format(local, "yyyy-MM-dd HH:mm:ss")})
