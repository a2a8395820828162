"""Making up for missed daily runs after an outage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import TRADE_COLUMNS, TRADE_SCHEMA
from ..session import fresh_dir
from ..sources import files, landing, sinks, tables
from . import RUN_TIMESTAMP
from .outputs import run_batch


def _exported(spark: SparkSession, folder: str) -> str | None:
    """Where a finished run exported its book, or None before that."""
    try:
        return sinks.current_version(spark, folder)
    except FileNotFoundError:
        return None


def catch_up(
    spark: SparkSession,
    events: DataFrame,
    stored: DataFrame,
    root: str,
    run_ts=None,
    rejected_folder: str | None = None,
    quarantine_folder: str | None = None,
) -> DataFrame:
    """Run the missed daily batches in order; returns the book after the last one.

    ``events`` and ``stored`` are landed lines (file_name, line_no, line); the date in
    an event file's path says which run it belongs to and is that run's process date.
    Each run exports the whole book to ``root/<date>``, the only stored input of the
    next. Calling this again with the same root after a failure goes on from the last
    export. Without any event file the book is the last stored row of each trade. The other outputs are written if named, one folder for each run.
    """
    root = root.rstrip("/")
    day = landing.run_date(F.col("file_name"))
    # One row for each missed day.
    days = [r.day.isoformat() for r in events.select(day.alias("day")).distinct().where("day IS NOT NULL").orderBy("day").collect()]
    last = None
    for today in days:
        export = _exported(spark, f"{root}/{today}")
        if export is None:
            # An export has one typed row for each trade: its lines need no numbers and no checks.
            before, book = (None, sinks.read_jsonl(spark, last, TRADE_SCHEMA)) if last else (stored, None)
            outputs = {"rejected_folder": rejected_folder, "quarantine_folder": quarantine_folder}
            named = {name: f"{folder.rstrip('/')}/{today}" for name, folder in outputs.items() if folder}
            todays = events.where(day == F.lit(today).cast("date"))
            result = run_batch(spark, todays, before, today, run_ts, scope="all", book=book, **named)
            # The export comes last: it marks the run as finished.
            export = sinks.publish_jsonl(result, f"{root}/{today}")
        last = export
    if last is None:
        rows = landing.decoded(stored).where(F.col("reason").isNull())
        return rows.groupBy("trade_id").agg(F.max(F.struct("file_name", "line_no", *TRADE_COLUMNS)).alias("last")).select(*(f"last.{c}" for c in TRADE_COLUMNS))
    return sinks.read_jsonl(spark, last, TRADE_SCHEMA)


def catch_up_files(spark: SparkSession, events: str, snapshot: str, root: str, run_ts=None, **outputs: str | None) -> DataFrame:
    """``catch_up`` on JSON-lines files at any two paths."""
    return catch_up(spark, files.read_landed_files(spark, events), files.read_landed_files(spark, snapshot), root, run_ts, **outputs)


def catch_up_runs(spark: SparkSession, tables_dir: str, root: str | None = None, run_ts=RUN_TIMESTAMP) -> DataFrame:
    """The book after one run for each day of landed event files."""
    root = (root or fresh_dir(spark, "catch-up")).rstrip("/")
    lines = tables.landing_lines(spark, tables_dir)
    events, stored = (lines.where(F.col("file_name").startswith(p)) for p in (landing.EVENTS_PREFIX, landing.SNAPSHOT_PREFIX))
    return catch_up(spark, events, stored, f"{root}/book", run_ts, f"{root}/rejected", f"{root}/quarantine")
