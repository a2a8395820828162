"""Jobs that write results to JSON-lines folders, catalog tables and keyed sinks.

Each job writes to a folder (or table) that it creates under the shared root
unless the caller names one, and returns what reading the output back gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit, reconcile as rc
from ..schema import AUDIT_SCHEMA, TRADE_COLUMNS, TRADE_SCHEMA
from ..session import ensure_checkpoint_dir, fresh_dir, fresh_table_name
from ..sources import files, landing, messages, sinks, tables
from . import PROCESS_DATE, RUN_TIMESTAMP
from . import reconcile as _reconcile_sql
from .reconcile import reconcile_trades, rejection_audit


def sink_valid_jsonl(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Reconciled valid trades published as JSON lines, read back with the trade schema."""
    folder = folder or fresh_dir(spark, "valid-jsonl")
    sinks.publish_jsonl(reconcile_trades(spark, tables_dir), folder)
    return sinks.read_published_jsonl(spark, folder, TRADE_SCHEMA)


def sink_rejected_jsonl(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The rejection audit published as JSON lines with a nested payload, read back."""
    folder = folder or fresh_dir(spark, "rejected-jsonl")
    sinks.publish_jsonl(rejection_audit(spark, tables_dir), folder)
    return sinks.read_published_jsonl(spark, folder, AUDIT_SCHEMA)


def sink_valid_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Reconciled valid trades appended to a table created on first use."""
    table = table or fresh_table_name("valid_trades")
    location = fresh_dir(spark, table)
    sinks.append_table(sinks.require_key(reconcile_trades(spark, tables_dir)), table, location)
    return spark.table(table).select(*TRADE_COLUMNS)


def audit_with_date(rejections: DataFrame) -> DataFrame:
    return rejections.withColumn("rejected_date", F.to_date("rejected_at"))


def sink_rejected_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Rejections appended to an audit table partitioned by rejection date."""
    table = table or fresh_table_name("rejected_trades")
    location = fresh_dir(spark, table)
    rows = audit_with_date(sinks.require_key(rejection_audit(spark, tables_dir)))
    sinks.append_table(rows, table, location, partition_by=["rejected_date"])
    return spark.table(table).select(*AUDIT_SCHEMA.fieldNames(), "rejected_date")


def export_book_snapshot(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The curated book exported as JSON lines for the next run's stored trades."""
    folder = folder or fresh_dir(spark, "book-snapshot")
    sinks.publish_jsonl(tables.trade_book(spark, tables_dir).select(*TRADE_COLUMNS), folder)
    return sinks.read_published_jsonl(spark, folder, TRADE_SCHEMA)


def sink_keyed_messages(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every event published as a keyed JSON message; returns the sink's contents."""
    target = target or fresh_dir(spark, "keyed-messages")
    sinks.publish_keyed(messages.keyed(tables.trade_events(spark, tables_dir)), target)
    return spark.read.parquet(target).select("key", "value")


def batch_reconcile_files(
    spark: SparkSession,
    tables_dir: str,
    process_date=PROCESS_DATE,
    run_ts=RUN_TIMESTAMP,
    output_root: str | None = None,
) -> DataFrame:
    """The whole batch job over the table of landed lines, with every output.

    Returns what reading the published valid trades back gives.
    """
    lines = tables.landing_lines(spark, tables_dir)
    root = output_root or fresh_dir(spark, "batch-run")
    run_batch(
        spark,
        lines.where(F.col("file_name").startswith(landing.EVENTS_PREFIX)),
        lines.where(F.col("file_name").startswith(landing.SNAPSHOT_PREFIX)),
        process_date,
        run_ts,
        valid_folder=f"{root}/valid",
        rejected_folder=f"{root}/rejected",
        valid_table=fresh_table_name("valid_trades"),
        rejected_table=fresh_table_name("rejected_trades"),
        quarantine_table=fresh_table_name("quarantined_lines"),
    )
    return sinks.read_published_jsonl(spark, f"{root}/valid", TRADE_SCHEMA)


def reconcile_files(spark: SparkSession, events: str, snapshot: str | None = None, process_date=None, run_ts=None, **outputs: str | None) -> DataFrame:
    """The whole batch job over JSON-lines files at any two paths.

    ``events`` and ``snapshot`` are files or folders; without a snapshot every
    trade is new. A book published with ``sinks.publish_jsonl`` is read from the
    folder that ``sinks.current_version`` names. ``outputs`` are those of ``run_batch``.
    """
    stored = files.read_landed_files(spark, snapshot) if snapshot else None
    return run_batch(spark, files.read_landed_files(spark, events), stored, process_date, run_ts, **outputs)


def run_batch(
    spark: SparkSession,
    events: DataFrame,
    stored: DataFrame | None,
    process_date=None,
    run_ts=None,
    *,
    valid_folder: str | None = None,
    rejected_folder: str | None = None,
    valid_table: str | None = None,
    rejected_table: str | None = None,
    quarantine_table: str | None = None,
    quarantine_folder: str | None = None,
    scope: str = "touched",
    book: DataFrame | None = None,
) -> DataFrame:
    """Reconcile landed event lines with landed stored-trade lines.

    Both are frames of (file_name, line_no, line). Only the outputs that are
    named get written; the valid trades are returned, with ``scope="all"`` also those
    that no event touched. Each line is decoded once. A ``book`` of typed trades, one row
    for each, can take the place of the stored lines.
    Decoded lines, decisions and valid trades are checkpointed to the shared
    folder, so every output reads them from there and a lost executor repeats
    only its own tasks.
    """
    ensure_checkpoint_dir(spark)
    day = rc.date_column(process_date)
    lines = events.withColumn("src", F.lit(1))
    if stored is not None:
        lines = lines.unionByName(stored.withColumn("src", F.lit(0)))
    decoded = landing.decoded(lines).select("src", "file_name", "line_no", "line", "reason", *TRADE_COLUMNS).checkpoint()
    trades = decoded.where(F.col("reason").isNull()).withColumn("arrival", F.struct("file_name", "line_no"))
    last = F.max(F.struct("arrival", *TRADE_COLUMNS)).alias("last")
    if book is None:
        latest = trades.where("src = 0").groupBy("trade_id").agg(last).select("last.*")
    else:
        latest = book.withColumn("arrival", F.lit(None).cast(trades.schema["arrival"].dataType))
    seeds = rc.tag_stored(latest, F.col("arrival"))
    tagged = rc.tag_events(trades.where("src = 1"), F.col("arrival")).unionByName(seeds)

    decisions = rc.decide(tagged, process_date=day).checkpoint()
    valid = rc.settle_from_decisions(decisions, seeds, process_date=day, scope=scope).checkpoint()
    rejected = audit.audit_rows(rc.rejected(decisions), run_ts)

    if valid_folder:
        sinks.publish_jsonl(valid, valid_folder)
    if rejected_folder:
        sinks.publish_jsonl(rejected, rejected_folder)
    if valid_table:
        sinks.append_table(sinks.require_key(valid), valid_table, fresh_dir(spark, valid_table))
    if rejected_table:
        rows = audit_with_date(sinks.require_key(rejected))
        sinks.append_table(rows, rejected_table, fresh_dir(spark, rejected_table), partition_by=["rejected_date"])
    bad = decoded.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    if quarantine_folder:
        sinks.publish_jsonl(bad, quarantine_folder)
    if quarantine_table:
        sinks.append_table(bad, quarantine_table, fresh_dir(spark, quarantine_table))
    return valid


# SQL statements of the results (DuckDB dialect) over views named after the
# tables: each sink must read back exactly what it was given.
SINK_VALID_SQL = _reconcile_sql.RECONCILE_TOUCHED_SQL
SINK_REJECTED_SQL = _reconcile_sql.REJECTION_AUDIT_SQL
SINK_REJECTED_TABLE_SQL = (
    "SELECT *, DATE '2026-03-09' AS rejected_date FROM (" + _reconcile_sql.REJECTION_AUDIT_SQL + ")"
)
EXPORT_BOOK_SQL = """
SELECT trade_id, portfolio, counterparty, instrument, quantity, price, version, trade_date, maturity_date,
       updated_at, status FROM trade_book
"""
