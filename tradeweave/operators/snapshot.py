"""Stored-trade snapshot and curated-book comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import TRADE_COLUMNS
from .reconcile import date_column, expiry_status, latest_stored


def mark_expiry(stored: DataFrame, process_date) -> DataFrame:
    """Stored rows with status recomputed from maturity; the stored status is ignored."""
    return stored.select(
        *[expiry_status(F.col("maturity_date"), process_date).alias(c) if c == "status" else F.col(c)
          for c in TRADE_COLUMNS]
    )


def expire_sweep(book: DataFrame, process_date) -> DataFrame:
    """Book rows with matured trades EXPIRED, others VALID; unknown maturity keeps its status."""
    d = date_column(process_date)
    status = (
        F.when(F.col("maturity_date").isNull(), F.col("status"))
        .when(F.col("maturity_date") < d, F.lit("EXPIRED"))
        .otherwise(F.lit("VALID"))
    )
    return book.select(*[status.alias(c) if c == "status" else F.col(c) for c in TRADE_COLUMNS])


def lookup_stored(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Each event with the stored version, maturity and line of its trade (left equi-join).

    The planner picks the join strategy at run time: a broadcast when the stored
    side is measured small, else a sort-merge join. A trade that holds a large
    share of the events is split over tasks if ``stored`` is a plain scan; the
    result of an aggregation has to be written first.
    """
    s = stored.select(
        "trade_id",
        F.col("version").alias("stored_version"),
        F.col("maturity_date").alias("stored_maturity_date"),
        F.col("snap_seq").alias("stored_snap_seq"),
    )
    return events.select("ingest_seq", "trade_id", "version").join(s, "trade_id", "left").select(
        "ingest_seq", "trade_id", "version", "stored_version", "stored_maturity_date", "stored_snap_seq"
    )


def snapshot_conflicts(snapshot: DataFrame) -> DataFrame:
    """Trades listed more than once where the last line is not the highest version."""
    g = snapshot.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.struct("snap_seq", "version")).alias("_last"),
        F.max("version").alias("max_version"),
    )
    return g.where(F.col("n_rows") > 1).select(
        "trade_id",
        "n_rows",
        F.col("_last.version").alias("last_version"),
        "max_version",
        (F.col("_last.version") < F.col("max_version")).alias("regressed"),
    )


def drift(stored: DataFrame, book: DataFrame) -> DataFrame:
    """Trades present on one side only, or differing in any non-key column (null equals null)."""
    value_cols = TRADE_COLUMNS[1:]
    s = stored.select("trade_id", F.lit(True).alias("_in_s"), *[F.col(c).alias(f"s_{c}") for c in value_cols])
    b = book.select("trade_id", F.lit(True).alias("_in_b"), *[F.col(c).alias(f"b_{c}") for c in value_cols])
    j = s.join(b, "trade_id", "full_outer")
    both = F.col("_in_s").isNotNull() & F.col("_in_b").isNotNull()
    n_diff = sum(
        (~F.col(f"s_{c}").eqNullSafe(F.col(f"b_{c}"))).cast("int") for c in value_cols
    )
    out = j.select(
        "trade_id",
        F.col("_in_s").isNotNull().alias("in_snapshot"),
        F.col("_in_b").isNotNull().alias("in_book"),
        F.col("s_version").alias("snapshot_version"),
        F.col("b_version").alias("book_version"),
        F.when(both, n_diff).cast("int").alias("n_diff"),
    )
    return out.where(~(F.col("in_snapshot") & F.col("in_book")) | (F.col("n_diff") > 0))


__all__ = ["latest_stored", "mark_expiry", "expire_sweep", "lookup_stored", "snapshot_conflicts", "drift"]
