"""Jobs on the stored snapshot, the staging table and the curated book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bi, merge, snapshot as snap
from ..operators.reconcile import latest_stored, tag_events, tag_stored
from ..schema import TRADE_COLUMNS
from ..session import fresh_dir
from ..sources import tables
from . import PROCESS_DATE


def dedupe_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored row per trade: the last line listed wins, whatever its version."""
    return latest_stored(tables.trade_snapshot(spark, tables_dir))


def mark_expiry(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Stored trades with status recomputed from maturity."""
    return snap.mark_expiry(dedupe_snapshot(spark, tables_dir), process_date)


def lookup_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incoming event with the stored version of its trade, if any."""
    latest = fresh_dir(spark, "latest-stored")
    dedupe_snapshot(spark, tables_dir).select("trade_id", "version", "maturity_date", "snap_seq").write.parquet(latest)
    return snap.lookup_stored(tables.trade_events(spark, tables_dir), spark.read.parquet(latest))


def key_and_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows (src 0) and incoming events (src 1) side by side."""
    stored = tag_stored(dedupe_snapshot(spark, tables_dir), "snap_seq")
    events = tag_events(tables.trade_events(spark, tables_dir), "ingest_seq")
    return stored.unionByName(events).select(F.col("src").cast("int"), "seq", *TRADE_COLUMNS)


def snapshot_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades listed more than once whose last line is not the highest version."""
    return snap.snapshot_conflicts(tables.trade_snapshot(spark, tables_dir))


def book_snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades on which the stored export and the curated book disagree."""
    return snap.drift(dedupe_snapshot(spark, tables_dir), tables.trade_book(spark, tables_dir))


def expire_sweep(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Curated book with matured trades EXPIRED and the rest VALID."""
    return snap.expire_sweep(tables.trade_book(spark, tables_dir), process_date)


def staging_latest_per_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged row a merge would use, per trade."""
    return merge.latest_staged(tables.trade_staging(spark, tables_dir))


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated book after the version-guarded upsert of the reduced staging table."""
    source = merge.latest_staged(tables.trade_staging(spark, tables_dir))
    return merge.merge(tables.trade_book(spark, tables_dir), source)


def merge_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the upsert does to every trade."""
    source = merge.latest_staged(tables.trade_staging(spark, tables_dir))
    return merge.change_log(tables.trade_book(spark, tables_dir), source)


def merge_runs_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated book after merging every staging run in run order."""
    return merge.merge_runs_in_order(tables.trade_book(spark, tables_dir), tables.trade_staging(spark, tables_dir))


def book_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live trades and gross notional per portfolio and counterparty."""
    return bi.exposure(tables.trade_book(spark, tables_dir))


def maturity_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades and notional by maturity month and instrument."""
    return bi.maturity_ladder(tables.trade_book(spark, tables_dir))


def top_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten counterparties with the largest gross notional of live trades."""
    return bi.top_counterparties(tables.trade_book(spark, tables_dir))


# SQL statements of the results (DuckDB dialect) over views named after the tables.
LATEST_STORED_SQL = """
SELECT snap_seq, trade_id, portfolio, counterparty, instrument, quantity, price, version, trade_date,
       maturity_date, updated_at, status
FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY snap_seq DESC) AS rn FROM trade_snapshot)
WHERE rn = 1
"""

LATEST_STAGED_SQL = """
SELECT run_id, loaded_at, trade_id, portfolio, counterparty, instrument, quantity, price, version, trade_date,
       maturity_date, updated_at, status
FROM (SELECT *, row_number() OVER (PARTITION BY trade_id
        ORDER BY version DESC NULLS LAST, loaded_at DESC, run_id DESC) AS rn FROM trade_staging)
WHERE rn = 1
"""

MERGE_UPSERT_SQL = """
WITH s AS (""" + LATEST_STAGED_SQL + """)
SELECT CASE WHEN t.trade_id IS NULL OR (s.trade_id IS NOT NULL AND s.version >= t.version) THEN s.trade_id ELSE t.trade_id END,
       CASE WHEN t.trade_id IS NULL OR (s.trade_id IS NOT NULL AND s.version >= t.version) THEN s.portfolio ELSE t.portfolio END,
       CASE WHEN t.trade_id IS NULL OR (s.trade_id IS NOT NULL AND s.version >= t.version) THEN s.counterparty ELSE t.counterparty END,
       CASE WHEN t.trade_id IS NULL OR (s.trade_id IS NOT NULL AND s.version >= t.version) THEN s.instrument ELSE t.instrument END,
       CASE WHEN t.trade_id IS NULL OR (s.trade_id IS NOT NULL AND s.version >= t.version) THEN s.quantity ELSE t.quantity END,
       CASE WHEN t.trade_id IS NULL OR (s.trade_id IS NOT NULL AND s.version >= t.version) THEN s.price ELSE t.price END,
       CASE WHEN t.trade_id IS NULL OR (s.trade_id IS NOT NULL AND s.version >= t.version) THEN s.version ELSE t.version END,
       CASE WHEN t.trade_id IS NULL OR (s.trade_id IS NOT NULL AND s.version >= t.version) THEN s.trade_date ELSE t.trade_date END,
       CASE WHEN t.trade_id IS NULL OR (s.trade_id IS NOT NULL AND s.version >= t.version) THEN s.maturity_date ELSE t.maturity_date END,
       CASE WHEN t.trade_id IS NULL OR (s.trade_id IS NOT NULL AND s.version >= t.version) THEN s.updated_at ELSE t.updated_at END,
       CASE WHEN t.trade_id IS NULL OR (s.trade_id IS NOT NULL AND s.version >= t.version) THEN s.status ELSE t.status END
FROM trade_book t FULL OUTER JOIN s ON t.trade_id = s.trade_id
"""

BOOK_EXPOSURE_SQL = """
SELECT portfolio, counterparty, count(*) AS n_trades,
       CAST(sum(CAST(CASE WHEN quantity IS NOT NULL AND price IS NOT NULL THEN abs(CAST(quantity AS DOUBLE) * price) END
                AS DECIMAL(38, 6))) AS DOUBLE) AS gross_notional
FROM trade_book WHERE status = 'VALID' GROUP BY portfolio, counterparty
"""

SNAPSHOT_CONFLICTS_SQL = """
SELECT trade_id, count(*) AS n_rows, arg_max(version, snap_seq) AS last_version, max(version) AS max_version,
       arg_max(version, snap_seq) < max(version) AS regressed
FROM trade_snapshot GROUP BY trade_id HAVING count(*) > 1
"""

MARK_EXPIRY_SQL = """
SELECT trade_id, portfolio, counterparty, instrument, quantity, price, version, trade_date, maturity_date,
       updated_at, CASE WHEN maturity_date < DATE '2026-03-09' THEN 'EXPIRED' ELSE 'VALID' END AS status
FROM (""" + LATEST_STORED_SQL + """)
"""

LOOKUP_SNAPSHOT_SQL = """
SELECT e.ingest_seq, e.trade_id, e.version, s.version AS stored_version, s.maturity_date AS stored_maturity_date,
       s.snap_seq AS stored_snap_seq
FROM trade_events e LEFT JOIN (""" + LATEST_STORED_SQL + """) s ON e.trade_id = s.trade_id
"""

KEY_AND_TAG_SQL = """
SELECT 0 AS src, snap_seq AS seq, trade_id, portfolio, counterparty, instrument, quantity, price, version,
       trade_date, maturity_date, updated_at, status FROM (""" + LATEST_STORED_SQL + """)
UNION ALL
SELECT 1, ingest_seq, trade_id, portfolio, counterparty, instrument, quantity, price, version,
       trade_date, maturity_date, updated_at, status FROM trade_events
"""

BOOK_SNAPSHOT_DRIFT_SQL = """
WITH s AS (""" + LATEST_STORED_SQL + """),
j AS (
  SELECT coalesce(s.trade_id, b.trade_id) AS trade_id, s.trade_id IS NOT NULL AS in_snapshot,
         b.trade_id IS NOT NULL AS in_book, s.version AS snapshot_version, b.version AS book_version,
         CASE WHEN s.trade_id IS NOT NULL AND b.trade_id IS NOT NULL THEN
           CAST((s.portfolio IS DISTINCT FROM b.portfolio) AS INT) + CAST((s.counterparty IS DISTINCT FROM b.counterparty) AS INT)
           + CAST((s.instrument IS DISTINCT FROM b.instrument) AS INT) + CAST((s.quantity IS DISTINCT FROM b.quantity) AS INT)
           + CAST((s.price IS DISTINCT FROM b.price) AS INT) + CAST((s.version IS DISTINCT FROM b.version) AS INT)
           + CAST((s.trade_date IS DISTINCT FROM b.trade_date) AS INT) + CAST((s.maturity_date IS DISTINCT FROM b.maturity_date) AS INT)
           + CAST((s.updated_at IS DISTINCT FROM b.updated_at) AS INT) + CAST((s.status IS DISTINCT FROM b.status) AS INT)
         END AS n_diff
  FROM s FULL OUTER JOIN trade_book b ON s.trade_id = b.trade_id
)
SELECT * FROM j WHERE NOT (in_snapshot AND in_book) OR n_diff > 0
"""

EXPIRE_SWEEP_SQL = """
SELECT trade_id, portfolio, counterparty, instrument, quantity, price, version, trade_date, maturity_date, updated_at,
       CASE WHEN maturity_date IS NULL THEN status WHEN maturity_date < DATE '2026-03-09' THEN 'EXPIRED'
            ELSE 'VALID' END AS status
FROM trade_book
"""

MERGE_CHANGE_LOG_SQL = """
WITH s AS (""" + LATEST_STAGED_SQL + """)
SELECT coalesce(t.trade_id, s.trade_id) AS trade_id,
       CASE WHEN t.trade_id IS NULL THEN 'INSERT' WHEN s.trade_id IS NULL THEN 'KEEP'
            WHEN s.version >= t.version THEN 'UPDATE' ELSE 'SKIP' END AS action,
       t.version AS old_version,
       CASE WHEN t.trade_id IS NULL OR s.version >= t.version THEN s.version ELSE t.version END AS new_version
FROM trade_book t FULL OUTER JOIN s ON t.trade_id = s.trade_id
"""

MATURITY_LADDER_SQL = """
SELECT strftime(maturity_date, '%Y-%m') AS maturity_month, instrument, count(*) AS n_trades,
       CAST(sum(CAST(CASE WHEN quantity IS NOT NULL AND price IS NOT NULL THEN CAST(quantity AS DOUBLE) * price END
                AS DECIMAL(38, 6))) AS DOUBLE) AS notional
FROM trade_book WHERE maturity_date IS NOT NULL GROUP BY 1, 2
"""

TOP_COUNTERPARTIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY gross_notional DESC, counterparty) AS INT) AS rank, counterparty,
       gross_notional, n_trades
FROM (SELECT counterparty, CAST(sum(CAST(abs(CAST(quantity AS DOUBLE) * price) AS DECIMAL(38, 6))) AS DOUBLE)
             AS gross_notional, count(*) AS n_trades
      FROM trade_book
      WHERE status = 'VALID' AND counterparty IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
      GROUP BY counterparty)
QUALIFY rank <= 10
"""
