"""Data-quality profiles of the event feed: redeliveries, ordering, ties, spelling, lateness, load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import TRADE_COLUMNS
from .prefix import prior_max

# Arrival-sequence chunk for ordered scans by ingest_seq: wide enough that
# ordinary trades sit in one chunk, narrow enough to split a hot trade.
SEQ_CHUNK = 1 << 20


def dedupe_redelivered(events: DataFrame) -> DataFrame:
    """One row per distinct ``ingest_seq`` (redelivered copies are identical).

    ``dropDuplicates`` plans a partial aggregation, so copies collapse on each
    input partition before the shuffle.
    """
    return events.dropDuplicates(["ingest_seq"]).select("ingest_seq", *TRADE_COLUMNS, "publish_ts")


def redeliveries(events: DataFrame) -> DataFrame:
    """Events received more than once, with the number of copies."""
    g = events.groupBy("ingest_seq").agg(F.count(F.lit(1)).alias("n_copies"), F.first("trade_id").alias("trade_id"))
    return g.where(F.col("n_copies") > 1).select("ingest_seq", "trade_id", "n_copies")


def out_of_order(events: DataFrame) -> DataFrame:
    """Events that arrived after a newer update of the same trade."""
    scanned = prior_max(
        events.select("ingest_seq", "trade_id", "version", "updated_at"),
        keys=["trade_id"],
        chunk=[F.floor(F.col("ingest_seq") / F.lit(SEQ_CHUNK))],
        order=[F.col("ingest_seq")],
        value=F.col("updated_at"),
        out_max="max_prior_updated_at",
        out_pos="_pos",
    )
    # A repeat has its event's own time, so it never makes an event late; only
    # the few late events have to be freed of repeats.
    return scanned.where(F.col("updated_at") < F.col("max_prior_updated_at")).select(
        "ingest_seq", "trade_id", "version", "updated_at", "max_prior_updated_at"
    ).dropDuplicates(["ingest_seq"])


def tie_groups(events: DataFrame) -> DataFrame:
    """Groups of distinct events tied on (trade_id, updated_at, version)."""
    g = events.groupBy("trade_id", "updated_at", "version").agg(
        F.countDistinct("ingest_seq").alias("n_events"),
        F.countDistinct("price").alias("n_prices"),
        F.max("ingest_seq").alias("winner_ingest_seq"),
    )
    return g.where(F.col("n_events") >= 2)


def counterparty_variants(events: DataFrame) -> DataFrame:
    """Counterparty names spelled several ways, differing only in case or surrounding white space."""
    norm = F.upper(F.regexp_replace(F.col("counterparty"), r"(?U)^\s+|\s+$", ""))
    g = events.groupBy(norm.alias("norm_name")).agg(
        F.countDistinct("counterparty").alias("n_variants"), F.count(F.lit(1)).alias("n_events")
    )
    return g.where(F.col("n_variants") > 1)


def late_events(events: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Distinct events published more than ``threshold_seconds`` after their update time."""
    delay_us = F.unix_micros(F.col("publish_ts")) - F.unix_micros(F.col("updated_at"))
    late = events.where(delay_us > F.lit(threshold_seconds * 1_000_000))
    return late.select(
        "ingest_seq",
        "trade_id",
        "updated_at",
        "publish_ts",
        F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    ).dropDuplicates(["ingest_seq"])


def hot_trades(events: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` trades by event rows (ties by trade_id), with distinct versions."""
    g = events.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("version").alias("n_versions")
    )
    ordering = [F.col("n_events").desc(), F.col("trade_id").asc()]
    best = g.orderBy(*ordering).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"), "trade_id",
                       "n_events", "n_versions")


def daily_volume(events: DataFrame) -> DataFrame:
    """Rows, distinct events, distinct trades and top version per UTC day and instrument."""
    return events.groupBy(F.to_date("updated_at").alias("event_date"), "instrument").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("ingest_seq").alias("n_events"),
        F.countDistinct("trade_id").alias("n_trades"),
        F.max("version").alias("max_version"),
    )


def group_by_trade(events: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """All events of each trade in one record: count, versions in processing order, time span.

    Versions are first gathered and sorted per (trade, hour), then the sorted
    hour lists are concatenated per trade, so sorting a hot trade's history is
    spread over many tasks. The per-trade list itself is the requested output.
    """
    hour = F.floor(F.unix_seconds("updated_at") / F.lit(chunk_seconds)).alias("_h")
    per_hour = events.groupBy("trade_id", hour).agg(
        F.array_sort(F.collect_list(F.struct("updated_at", "version", "ingest_seq"))).alias("_evs"),
        F.count(F.lit(1)).alias("_n"),
        F.min("updated_at").alias("_first"),
        F.max("updated_at").alias("_last"),
    )
    g = per_hour.groupBy("trade_id").agg(
        F.array_sort(F.collect_list(F.struct("_h", F.transform("_evs", lambda e: e["version"]).alias("v")))).alias(
            "_parts"
        ),
        F.sum("_n").alias("n_events"),
        F.min("_first").alias("first_updated_at"),
        F.max("_last").alias("last_updated_at"),
    )
    return g.select(
        "trade_id",
        F.col("n_events").cast("long").alias("n_events"),
        F.flatten(F.transform("_parts", lambda p: p["v"])).alias("versions"),
        "first_updated_at",
        "last_updated_at",
    )
