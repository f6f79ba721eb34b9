"""Timestamp parsing and date parts. Uses TIMESTAMP_NTZ, so results don't depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldsmith.functions.scalar import ColumnOrName

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Text like `2016-01-03 07:05:09` as a timestamp without zone."""
    return F.to_timestamp_ntz(text, F.lit(TIMESTAMP_FORMAT))


def calendar_parts(timestamp: ColumnOrName, prefix: str) -> dict[str, Column]:
    """Extract month, ISO week, day of month, weekday (Monday is 0) and hour as `<prefix>_<part>` columns."""
    extractors = {
        "month": F.month,
        "week": F.weekofyear,
        "day": F.day,
        "weekday": F.weekday,
        "hour": F.hour,
    }
    return {
        f"{prefix}_{name}": extract(timestamp) for name, extract in extractors.items()
    }
