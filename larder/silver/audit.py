"""Audit columns that record which run wrote a row."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from larder.functions.dates import timestamp_ntz_literal


def with_audit(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``processed_at`` and ``dw_date``. Passing in ``run_time`` gives a run one timestamp."""
    run_ts = timestamp_ntz_literal(run_time)
    return rows.selectExpr(
        "*", f"{run_ts} AS processed_at", f"to_date({run_ts}) AS dw_date"
    )


def has_current_audit_columns(rows: DataFrame, run_time: datetime) -> bool:
    """Return whether the audit columns match ``run_time``. Assumes all rows share their values."""
    return (
        rows.limit(1)
        .where(f"processed_at != {timestamp_ntz_literal(run_time)}")
        .isEmpty()
    )


def refresh_audit_columns(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Replace the existing audit columns with values for ``run_time``."""
    return with_audit(rows.drop("processed_at", "dw_date"), run_time)
