"""Date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, make_dt_interval, to_date, trunc


def timestamp_ntz_literal(timestamp: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` SQL literal, dropping any time zone without conversion."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"


def week_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_date(column), "week")


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(column), "month")


def hour_start(column: Column | str) -> Column:
    """Truncate a wall-clock timestamp to the hour.

    ``date_trunc`` would convert via the session time zone and shift times in a daylight-saving gap.
    """
    midnight = to_date(column).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(column))
