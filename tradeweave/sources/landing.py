"""Landed JSON-lines files, one row per physical line.

Event files sit under ``landing/events/dt=D/hr=HH/`` and stored-trade exports
under ``landing/snapshot/``. Blank lines (empty after trimming white space)
are skipped; every other line is validated as a trade record and either typed
or quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import trade_json
from ..schema import BAD_JSON, BAD_VALUE, MISSING_FIELD, TRADE_COLUMNS

EVENTS_PREFIX = "landing/events/"
SNAPSHOT_PREFIX = "landing/snapshot/"


def _blank() -> F.Column:
    return trade_json.trim_ws(F.col("line")) == ""


def decoded(lines: DataFrame) -> DataFrame:
    """Non-blank lines with typed trade columns and a quarantine ``reason``."""
    return trade_json.decode_trades(lines.where(~_blank()), F.col("line"))


def valid_trades(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """Valid lines (optionally only files under ``prefix``): file_name, line_no and the 11 columns."""
    if prefix is not None:
        lines = lines.where(F.col("file_name").startswith(prefix))
    return decoded(lines).where(F.col("reason").isNull()).select("file_name", "line_no", *TRADE_COLUMNS)


def events(lines: DataFrame) -> DataFrame:
    """Typed event lines; arrival order is (file_name, line_no)."""
    return valid_trades(lines, EVENTS_PREFIX)


def snapshot(lines: DataFrame) -> DataFrame:
    """Typed stored-trade lines in file order; empty when there are no snapshot files."""
    return valid_trades(lines, SNAPSHOT_PREFIX)


def quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not valid trades, exactly as stored, with the reason."""
    return decoded(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def repaired(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines read again without their mechanical faults.

    A leading byte-order mark is removed, and ``updated_at`` may have a fraction, which
    is dropped, or an offset, which is converted to UTC. ``reason`` becomes
    ``quarantined_for``; the new ``reason`` is null for lines that are valid trades now.
    """
    text = F.regexp_replace(trade_json.trim_ws(F.col("line")), "^\ufeff", "")
    lines = quarantined.withColumnRenamed("reason", "quarantined_for")
    return trade_json.decode_trades(lines, text, trade_json.offset_timestamp)


def file_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank, valid and invalid counts, invalid split by reason."""
    blank = _blank()
    typed = trade_json.decode_trades(lines.withColumn("_blank", blank), F.col("line"))
    reason = F.when(F.col("_blank"), F.lit("BLANK")).otherwise(F.coalesce(F.col("reason"), F.lit("VALID")))
    r = typed.select("file_name", reason.alias("r"))
    def n(value):
        return F.count(F.when(F.col("r") == value, 1))

    return r.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n("BLANK").alias("n_blank"),
        n("VALID").alias("n_valid"),
        F.count(F.when(F.col("r").isin(BAD_JSON, MISSING_FIELD, BAD_VALUE), 1)).alias("n_invalid"),
        n(BAD_JSON).alias("n_bad_json"),
        n(MISSING_FIELD).alias("n_missing_field"),
        n(BAD_VALUE).alias("n_bad_value"),
    )


def run_date(file_name: F.Column) -> F.Column:
    """The process date of an hourly event file, from its ``dt=`` path segment."""
    return F.to_date(F.regexp_extract(file_name, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))
