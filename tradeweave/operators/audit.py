"""Audit rows for rejected events and their summaries."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import TRADE_COLUMNS


def now_utc() -> _dt.datetime:
    """The current UTC time in whole seconds, read once per run."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def today_utc() -> _dt.date:
    """Today's UTC date, the default process date of a run."""
    return now_utc().date()


def run_timestamp(value=None) -> Column:
    """One run time for every audit row of a run (UTC, whole seconds).

    ``None`` stamps the current UTC time, read once when the plan is built, so
    every row of the run carries the same value.
    """
    if value is None:
        value = now_utc()
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(str(value).replace("T", " ").rstrip("Z")), "yyyy-MM-dd HH:mm:ss")


def payload() -> Column:
    """The offending record, exactly as received."""
    return F.struct(*[F.col(c) for c in TRADE_COLUMNS]).alias("payload")


def audit_rows(rejections: DataFrame, rejected_at, reason: str = "decision", extra: Sequence[str] = ()) -> DataFrame:
    """Audit log rows: trade_id, version, reason, rejected_at, payload, after any ``extra`` columns."""
    return rejections.select(
        *extra,
        F.col("trade_id"),
        F.col("version"),
        F.col(reason).alias("reason"),
        run_timestamp(rejected_at).alias("rejected_at"),
        payload(),
    )
