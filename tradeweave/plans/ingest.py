"""Ingestion jobs: broker messages and landed JSON-lines files into typed trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import encode, trade_json
from ..operators import audit, reconcile as rc
from ..session import ensure_checkpoint_dir, fresh_dir, fresh_table_name
from ..sources import landing, messages, sinks, tables
from ..schema import TRADE_COLUMNS
from . import RUN_TIMESTAMP


def _route(decoded: DataFrame, valid_cols: list, bad_cols: list, root: str) -> tuple[str, str]:
    """Write the valid rows and the quarantined rows of one decode pass.

    What the two outputs need of the decoded rows is kept for both writes, so every
    record is decoded once; a bad record never stops the run.
    """
    decoded = trade_json.for_outputs(decoded, valid_cols, bad_cols).persist()
    decoded.where(F.col("reason").isNull()).select(*valid_cols).write.mode("errorifexists").parquet(f"{root}/valid")
    decoded.where(F.col("reason").isNotNull()).select(*bad_cols).write.mode("errorifexists").parquet(
        f"{root}/quarantine"
    )
    decoded.unpersist()
    return f"{root}/valid", f"{root}/quarantine"


MESSAGE_VALID = ["msg_id", "publish_ts", *TRADE_COLUMNS]
MESSAGE_BAD = ["msg_id", "publish_ts", "key", "value_text", "reason"]
LINE_VALID = ["file_name", "line_no", *TRADE_COLUMNS]
LINE_BAD = ["file_name", "line_no", "line", "reason"]


def route_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> tuple[str, str]:
    """Decode every message once into typed trades and a dead-letter output."""
    root = root or fresh_dir(spark, "messages")
    return _route(messages.decoded(tables.trade_messages(spark, tables_dir)), MESSAGE_VALID, MESSAGE_BAD, root)


def normalize_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trade messages as typed trades; invalid ones are diverted to the dead-letter output."""
    valid, _ = route_messages(spark, tables_dir)
    return spark.read.parquet(valid)


def quarantine_invalid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-letter output: messages that are not valid trades, with the reason."""
    _, bad = route_messages(spark, tables_dir)
    return spark.read.parquet(bad)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's JSON fields as raw text."""
    return messages.raw(tables.trade_messages(spark, tables_dir))


def parse_trade_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parsed date and time fields of every JSON-object message."""
    return messages.strict_dates(tables.trade_messages(spark, tables_dir))


def unknown_json_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema drift: unexpected top-level keys in trade messages."""
    return messages.unknown_keys(tables.trade_messages(spark, tables_dir))


def message_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages whose routing key does not name their trade."""
    return messages.key_mismatch(tables.trade_messages(spark, tables_dir))


def numeric_trade_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages with a numeric trade id and whether its text matches a stored trade."""
    return messages.numeric_ids(tables.trade_messages(spark, tables_dir), tables.trade_snapshot(spark, tables_dir))


def route_lines(spark: SparkSession, tables_dir: str, prefix: str | None, root: str | None = None) -> tuple[str, str]:
    """Decode the non-blank landed lines (of files under ``prefix``) into typed
    trades and quarantined lines, in one pass."""
    lines = tables.landing_lines(spark, tables_dir)
    if prefix is not None:
        lines = lines.where(F.col("file_name").startswith(prefix))
    root = root or fresh_dir(spark, "landed-lines")
    return _route(landing.decoded(lines), LINE_VALID, LINE_BAD, root)


def scan_events_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trade events from the landed hourly event files; invalid lines are quarantined."""
    valid, _ = route_lines(spark, tables_dir, landing.EVENTS_PREFIX)
    return spark.read.parquet(valid)


def scan_snapshot_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed stored trades from the landed snapshot export, in file order; invalid lines are quarantined."""
    valid, _ = route_lines(spark, tables_dir, landing.SNAPSHOT_PREFIX)
    return spark.read.parquet(valid)


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Every non-blank landed line that is not a valid trade, appended to a quarantine table."""
    table = table or fresh_table_name("quarantined_lines")
    sinks.append_table(landing.quarantine(tables.landing_lines(spark, tables_dir)), table, fresh_dir(spark, table))
    return spark.table(table).select(*LINE_BAD)


def validate_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: blank, valid and invalid line counts."""
    return landing.file_quality(tables.landing_lines(spark, tables_dir))


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trades serialised as JSON objects in the wire formats."""
    snap = tables.trade_snapshot(spark, tables_dir)
    return snap.select("snap_seq", encode.trade_json().alias("json"))


def hourly_file_runs(spark: SparkSession, tables_dir: str, root: str | None = None, run_ts=RUN_TIMESTAMP) -> DataFrame:
    """One independent reconciliation per hourly event file, all against the same snapshot.

    Runs are keyed by (file_name, trade_id) and use the date in the file's
    path as process date, so all runs are planned as one job. The stored row
    of a trade seeds each run that touches it. Each run has its own folder under
    ``valid/`` and ``rejected/``.
    """
    ensure_checkpoint_dir(spark)
    # Each line is decoded once and each event decided once, for both outputs.
    trades = landing.valid_trades(tables.landing_lines(spark, tables_dir)).checkpoint()
    ev, snap = (trades.where(F.col("file_name").startswith(p)) for p in (landing.EVENTS_PREFIX, landing.SNAPSHOT_PREFIX))
    last = F.max(F.struct("file_name", "line_no", F.struct(*TRADE_COLUMNS).alias("row"))).alias("last")
    stored = snap.groupBy("trade_id").agg(last).select("last.row.*")
    runs = ev.select("file_name", "trade_id").distinct()
    seeds = rc.tag_stored(runs.join(stored, "trade_id"), None, extra=["file_name"])
    run_date = landing.run_date(F.col("file_name"))
    keys = ["file_name", "trade_id"]
    tagged = rc.tag_events(ev, "line_no", extra=["file_name"]).unionByName(seeds)
    # A (file, trade) group is bounded by the file: no hot-key split.
    decisions = rc.decide(tagged, keys=keys, process_date=run_date, hot_rows=None).checkpoint()
    final = rc.settle_from_decisions(decisions, seeds, keys, process_date=run_date)
    rejected = audit.audit_rows(rc.rejected(decisions), run_ts, extra=["file_name"])
    out = root or fresh_dir(spark, "hourly-runs")
    for name, result in (("valid", final), ("rejected", rejected)):
        # Keeps a run's rows together, and splits a run too large for one task.
        by_run = result.withColumn("run", F.col("file_name")).hint("rebalance", F.col("run"))
        by_run.write.mode("errorifexists").partitionBy("run").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/valid").select("file_name", *TRADE_COLUMNS)
