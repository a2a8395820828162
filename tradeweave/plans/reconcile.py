"""Reconciliation jobs: events against the stored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit, reconcile as rc
from ..operators.prefix import AUTO
from ..schema import ACCEPTED, INVALID_MATURITY_DATE, LOWER_VERSION, TRADE_COLUMNS, VALID
from ..session import ensure_checkpoint_dir, fresh_dir
from ..sources import tables
from . import PROCESS_DATE, RUN_TIMESTAMP


def tagged_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events (src 1) and the latest stored row per trade (src 0), as one frame."""
    events = rc.tag_events(tables.trade_events(spark, tables_dir), "ingest_seq")
    stored = rc.tag_stored(rc.latest_stored(tables.trade_snapshot(spark, tables_dir)), "snap_seq")
    return events.unionByName(stored)


def raw_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events (src 1) and every snapshot line (src 0); the final-state aggregation
    picks the last line per trade itself."""
    events = rc.tag_events(tables.trade_events(spark, tables_dir), "ingest_seq")
    return events.unionByName(rc.tag_stored(tables.trade_snapshot(spark, tables_dir), "snap_seq"))


def decisions(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE, hot_rows=AUTO) -> DataFrame:
    """Every event row with its prior version, position and decision."""
    return rc.decide(tagged_inputs(spark, tables_dir), process_date=process_date, hot_rows=hot_rows)


def reconcile_trades(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Current state of every trade touched by events (the stored row if all were rejected)."""
    return rc.settle(raw_inputs(spark, tables_dir), process_date=process_date, scope="touched")


def reconcile_all_trades(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Current state of every trade with events or a stored row; untouched ones are expired by maturity."""
    return rc.settle(raw_inputs(spark, tables_dir), process_date=process_date, scope="all")


def reconcile_without_snapshot(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Reconcile events when no stored trades are supplied."""
    events = rc.tag_events(tables.trade_events(spark, tables_dir), "ingest_seq")
    return rc.settle(events, process_date=process_date, scope="touched")


def event_decisions(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Decision label of every event row, for audit and debugging."""
    return decisions(spark, tables_dir, process_date).select(
        F.col("seq").alias("ingest_seq"),
        "trade_id",
        "version",
        "updated_at",
        "prior_version",
        "decision",
        F.col("seq_in_key").alias("seq_in_trade"),
    )


def running_version(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Version in force just before each event, ignoring matured events."""
    return decisions(spark, tables_dir, process_date).select(
        F.col("seq").alias("ingest_seq"), "trade_id", "version", "prior_version"
    )


def rejection_audit(
    spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE, rejected_at=RUN_TIMESTAMP
) -> DataFrame:
    """Audit rows of every rejected event row, with one run timestamp."""
    return audit.audit_rows(rc.rejected(decisions(spark, tables_dir, process_date)), rejected_at)


def reject_past_maturity(
    spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE, rejected_at=RUN_TIMESTAMP
) -> DataFrame:
    """Events rejected because they matured before the process date.

    The maturity test precedes every version test, so this needs no ordering
    and no snapshot: a filter pushed into the scan.
    """
    events = tables.trade_events(spark, tables_dir)
    matured = events.where(F.col("maturity_date") < rc.date_column(process_date))
    return audit.audit_rows(matured.withColumn("_reason", F.lit(INVALID_MATURITY_DATE)), rejected_at, "_reason")


def reject_lower_version(
    spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE, rejected_at=RUN_TIMESTAMP
) -> DataFrame:
    """Events rejected because a higher version was already current."""
    lower = decisions(spark, tables_dir, process_date).where(F.col("decision") == LOWER_VERSION)
    return audit.audit_rows(lower, rejected_at)


def accept_or_replace(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Accepted events, each replacing the whole current row, with how it was accepted."""
    acc = decisions(spark, tables_dir, process_date).where(F.col("decision").isin(*ACCEPTED))
    return acc.select(
        F.col("seq").alias("ingest_seq"),
        "decision",
        *[F.lit(VALID).alias(c) if c == "status" else F.col(c) for c in TRADE_COLUMNS],
    )


def split_outputs(
    spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE, root: str | None = None
) -> DataFrame:
    """Valid and rejected outputs written from one decision pass, read back as one list.

    The decision frame is checkpointed to the shared folder once; the valid
    rows (final state per trade) and the rejected rows are both routed from
    it, then written side by side.
    """
    ensure_checkpoint_dir(spark)
    root = root or fresh_dir(spark, "split-outputs")
    tagged = tagged_inputs(spark, tables_dir)
    dec = rc.decide(tagged, process_date=process_date).checkpoint(eager=True)
    valid = rc.settle_from_decisions(dec, tagged.where(F.col("src") == 0), process_date=process_date)
    valid.select("trade_id", "version").write.mode("errorifexists").parquet(f"{root}/valid")
    rc.rejected(dec).select("trade_id", "version", F.col("decision").alias("reason")).write.mode(
        "errorifexists"
    ).parquet(f"{root}/rejected")
    return (
        spark.read.parquet(f"{root}/valid")
        .select(F.lit("valid").alias("output"), "trade_id", "version", F.lit(None).cast("string").alias("reason"))
        .unionByName(spark.read.parquet(f"{root}/rejected").select(F.lit("rejected").alias("output"), "*"))
    )


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each event in its trade's processing order.

    Uses the chunked prefix count of the rules engine (no stored rows), so a
    heavily amended trade is numbered without sorting its whole history in one
    task.
    """
    events = rc.tag_events(tables.trade_events(spark, tables_dir), "ingest_seq")
    return rc.positions(events).select(
        F.col("seq").alias("ingest_seq"), "trade_id", "updated_at", "version",
        F.col("seq_in_key").alias("seq_in_trade"),
    )


__all__ = [
    "reconcile_trades",
    "reconcile_all_trades",
    "reconcile_without_snapshot",
    "event_decisions",
    "running_version",
    "rejection_audit",
    "reject_past_maturity",
    "reject_lower_version",
    "accept_or_replace",
    "split_outputs",
    "order_events",
    "LOWER_VERSION",
]


# SQL statements of the results (DuckDB dialect) over views named after the tables. It states
# the rules with one unchunked window per trade, as an independent check of the
# chunked plan above.
STORED_SQL = """
stored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY snap_seq DESC) AS rn
    FROM trade_snapshot) WHERE rn = 1
),
tagged AS (
  SELECT 0 AS src, snap_seq AS seq, trade_id, portfolio, counterparty, instrument, quantity, price,
         version, trade_date, maturity_date, updated_at, status FROM stored
  UNION ALL
  SELECT 1 AS src, ingest_seq AS seq, trade_id, portfolio, counterparty, instrument, quantity, price,
         version, trade_date, maturity_date, updated_at, status FROM trade_events
)"""

DECISIONS_SQL = "WITH " + STORED_SQL + """,
labelled AS (
  SELECT *,
         max(CASE WHEN src = 0 OR maturity_date >= DATE '2026-03-09' THEN version END) OVER (
           PARTITION BY trade_id ORDER BY src, updated_at, version, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_version,
         count(*) FILTER (WHERE src = 1) OVER (
           PARTITION BY trade_id ORDER BY src, updated_at, version, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq_in_trade
  FROM tagged
)
SELECT seq AS ingest_seq, trade_id, version, updated_at, prior_version,
       CASE WHEN maturity_date < DATE '2026-03-09' THEN 'INVALID_MATURITY_DATE'
            WHEN version < prior_version THEN 'LOWER_VERSION'
            WHEN prior_version IS NULL THEN 'NEW'
            WHEN version = prior_version THEN 'REPLACE'
            ELSE 'UPGRADE' END AS decision,
       seq_in_trade
FROM labelled WHERE src = 1
"""

RECONCILE_TOUCHED_SQL = "WITH " + STORED_SQL + """,
ranked AS (
  SELECT *, max(src) OVER (PARTITION BY trade_id) AS touched,
         row_number() OVER (PARTITION BY trade_id
                            ORDER BY version DESC, src DESC, updated_at DESC, seq DESC) AS rn
  FROM tagged WHERE src = 0 OR maturity_date >= DATE '2026-03-09'
),
touched AS (SELECT DISTINCT trade_id FROM trade_events)
SELECT r.trade_id, portfolio, counterparty, instrument, quantity, price, version, trade_date, maturity_date,
       updated_at, CASE WHEN maturity_date < DATE '2026-03-09' THEN 'EXPIRED' ELSE 'VALID' END AS status
FROM ranked r JOIN touched t ON r.trade_id = t.trade_id WHERE rn = 1
"""

LABELLED_SQL = "WITH " + STORED_SQL + """,
labelled AS (
  SELECT *,
         max(CASE WHEN src = 0 OR maturity_date >= DATE '2026-03-09' THEN version END) OVER (
           PARTITION BY trade_id ORDER BY src, updated_at, version, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_version
  FROM tagged
),
decided AS (
  SELECT *, CASE WHEN maturity_date < DATE '2026-03-09' THEN 'INVALID_MATURITY_DATE'
                 WHEN version < prior_version THEN 'LOWER_VERSION'
                 WHEN prior_version IS NULL THEN 'NEW'
                 WHEN version = prior_version THEN 'REPLACE'
                 ELSE 'UPGRADE' END AS decision
  FROM labelled WHERE src = 1
)"""

RECONCILE_ALL_SQL = "WITH " + STORED_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id
                               ORDER BY version DESC, src DESC, updated_at DESC, seq DESC) AS rn
  FROM tagged WHERE src = 0 OR maturity_date >= DATE '2026-03-09'
)
SELECT trade_id, portfolio, counterparty, instrument, quantity, price, version, trade_date, maturity_date,
       updated_at, CASE WHEN maturity_date < DATE '2026-03-09' THEN 'EXPIRED' ELSE 'VALID' END AS status
FROM ranked WHERE rn = 1
"""

RECONCILE_WITHOUT_SNAPSHOT_SQL = """
SELECT trade_id, portfolio, counterparty, instrument, quantity, price, version, trade_date, maturity_date,
       updated_at, 'VALID' AS status
FROM (SELECT *, row_number() OVER (PARTITION BY trade_id
                                   ORDER BY version DESC, updated_at DESC, ingest_seq DESC) AS rn
      FROM trade_events WHERE maturity_date >= DATE '2026-03-09')
WHERE rn = 1
"""

RUNNING_VERSION_SQL = LABELLED_SQL + """
SELECT seq AS ingest_seq, trade_id, version, prior_version FROM decided
"""

REJECTION_AUDIT_SQL = LABELLED_SQL + """
SELECT trade_id, version, decision AS reason, TIMESTAMP '2026-03-09 12:00:00' AS rejected_at,
       struct_pack(trade_id, portfolio, counterparty, instrument, quantity, price, version, trade_date,
                   maturity_date, updated_at, status) AS payload
FROM decided WHERE decision IN ('INVALID_MATURITY_DATE', 'LOWER_VERSION')
"""

REJECT_LOWER_VERSION_SQL = REJECTION_AUDIT_SQL.replace(
    "decision IN ('INVALID_MATURITY_DATE', 'LOWER_VERSION')", "decision = 'LOWER_VERSION'"
)

REJECT_PAST_MATURITY_SQL = """
SELECT trade_id, version, 'INVALID_MATURITY_DATE' AS reason, TIMESTAMP '2026-03-09 12:00:00' AS rejected_at,
       struct_pack(trade_id, portfolio, counterparty, instrument, quantity, price, version, trade_date,
                   maturity_date, updated_at, status) AS payload
FROM trade_events WHERE maturity_date < DATE '2026-03-09'
"""

ACCEPT_OR_REPLACE_SQL = LABELLED_SQL + """
SELECT seq AS ingest_seq, decision, trade_id, portfolio, counterparty, instrument, quantity, price, version,
       trade_date, maturity_date, updated_at, 'VALID' AS status
FROM decided WHERE decision IN ('NEW', 'REPLACE', 'UPGRADE')
"""

SPLIT_OUTPUTS_SQL = LABELLED_SQL + """
SELECT 'valid' AS output, trade_id, version, NULL AS reason FROM (""" + RECONCILE_TOUCHED_SQL + """)
UNION ALL
SELECT 'rejected', trade_id, version, decision FROM decided
WHERE decision IN ('INVALID_MATURITY_DATE', 'LOWER_VERSION')
"""

ORDER_EVENTS_SQL = """
SELECT ingest_seq, trade_id, updated_at, version,
       row_number() OVER (PARTITION BY trade_id ORDER BY updated_at, version, ingest_seq) AS seq_in_trade
FROM trade_events
"""
