"""Curation jobs on catalog tables: staging append, curated-book merge,
expiry sweep and the day-by-day roll-forward of the stored book."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import audit, merge, reconcile as rc, snapshot as snap
from ..schema import INVALID_MATURITY_DATE, LOWER_VERSION, TRADE_COLUMNS
from ..session import ensure_checkpoint_dir, fresh_dir, fresh_table_name
from ..sources import parted_book, sinks, tables
from . import PROCESS_DATE, RUN_TIMESTAMP

# The days a week of daily runs covers, and the process date of the last one.
FIRST_DAY = "2026-03-02"
LAST_DAY = PROCESS_DATE
# The day whose staged rows the recovery job backs out by default.
FAULTY_DAY = "2026-03-05"


def _run_exists(spark: SparkSession, table: str, run_id: int, on_date=None) -> bool:
    """Whether ``table`` already holds rows of ``run_id``.

    ``on_date`` narrows the look-up to one ``rejected_date`` partition of an
    audit table, so the check reads one partition instead of the whole log.
    """
    rows = spark.table(table).where(F.col("run_id") == F.lit(run_id))
    if on_date is not None:
        rows = rows.where(F.col("rejected_date") == on_date)
    return bool(rows.limit(1).count())


def _insert(df: DataFrame, table: str) -> None:
    """Insert by name into an existing table (``insertInto`` is positional)."""
    cols = df.sparkSession.table(table).columns
    df.select(*cols).write.insertInto(table)


def stage_then_merge(
    spark: SparkSession,
    events: DataFrame,
    snapshot: DataFrame,
    staging_table: str,
    book_table: str,
    audit_table: str,
    run_id: int,
    loaded_at=RUN_TIMESTAMP,
    process_date=PROCESS_DATE,
    rejected_at=RUN_TIMESTAMP,
    book_root: str | None = None,
) -> DataFrame:
    """Whole curation run; returns the new curated book.

    1. Reconcile ``events`` (ingest_seq plus trade columns) against the latest
       row per trade of ``snapshot`` in one decision pass (checkpointed).
    2. Append the valid rows to ``staging_table`` under ``run_id``.
    3. Merge the staging table, reduced to one row per trade, into
       ``book_table``; the book's location is switched to the merged folder.
    4. Append the rejections, tagged with ``run_id``, to ``audit_table``.

    A rerun of the same ``run_id`` appends nothing twice, and merging the same
    staging contents again leaves the book unchanged.
    """
    ensure_checkpoint_dir(spark)
    tagged = rc.tag_events(events, "ingest_seq").unionByName(rc.tag_stored(rc.latest_stored(snapshot), "snap_seq"))
    decisions = rc.decide(tagged, process_date=process_date).checkpoint(eager=True)
    valid = rc.settle_from_decisions(decisions, tagged.where(F.col("src") == 0), process_date=process_date)

    if not _run_exists(spark, staging_table, run_id):
        staged = valid.select(
            F.lit(run_id).cast("long").alias("run_id"),
            audit.run_timestamp(loaded_at).alias("loaded_at"),
            *TRADE_COLUMNS,
        )
        _insert(staged, staging_table)

    source = merge.latest_staged(spark.table(staging_table))
    merged = merge.merge(spark.table(book_table).select(*TRADE_COLUMNS), source)
    sinks.replace_table(merged, book_table, book_root or fresh_dir(spark, f"{book_table}-versions"))

    if not _run_exists(spark, audit_table, run_id, F.to_date(audit.run_timestamp(rejected_at))):
        rejections = audit.audit_rows(rc.rejected(decisions), rejected_at).select(
            "*", F.lit(run_id).cast("long").alias("run_id"), F.to_date("rejected_at").alias("rejected_date")
        )
        _insert(rejections, audit_table)
    return spark.table(book_table).select(*TRADE_COLUMNS)


def merge_into_book(spark: SparkSession, book_table: str, staging: DataFrame, root: str | None = None) -> DataFrame:
    """Upsert the staged rows (reduced to one per trade) into the curated book table.

    The merged book is written to a new folder and the table's location is
    switched to it in one catalog operation, so readers see the old book or
    the new one. Merging the same staging again leaves the book unchanged.
    """
    source = merge.latest_staged(staging)
    merged = merge.merge(spark.table(book_table).select(*TRADE_COLUMNS), source)
    sinks.replace_table(merged, book_table, root or fresh_dir(spark, f"{book_table}-versions"))
    return spark.table(book_table).select(*TRADE_COLUMNS)


def back_out_faulty_day(
    spark: SparkSession, tables_dir: str, day: str = FAULTY_DAY, book_table: str | None = None, root: str | None = None
) -> DataFrame:
    """The curated book without what was staged on a faulty day, and which trades that changes.

    The rebuilt book replaces the contents of ``book_table`` in one catalog operation.
    """
    table = book_table or fresh_table_name("trade_book")
    faulty = F.to_date("loaded_at") == F.lit(day).cast("date")
    rebuilt = merge.merge_without(tables.trade_book(spark, tables_dir), tables.trade_staging(spark, tables_dir), faulty)
    sinks.replace_table(rebuilt, table, root or fresh_dir(spark, f"{table}-versions"))
    return spark.table(table)


def book_change_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the staging runs into the book, rewriting only the parts that change; returns the change feed.

    Called again with the same root, it merges the runs that have come since.
    """
    root = root or fresh_dir(spark, "parted-book")
    if not sinks.published(spark, root):
        parted_book.create(tables.trade_book(spark, tables_dir).select(*TRADE_COLUMNS), root)
    parted_book.merge_runs(spark, root, tables.trade_staging(spark, tables_dir))
    return parted_book.read_changes(spark, root)


def expire_book(spark: SparkSession, book_table: str, process_date=PROCESS_DATE, root: str | None = None) -> DataFrame:
    """Rewrite the curated book with statuses recomputed from maturity."""
    swept = snap.expire_sweep(spark.table(book_table).select(*TRADE_COLUMNS), process_date)
    sinks.replace_table(swept, book_table, root or fresh_dir(spark, f"{book_table}-versions"))
    return spark.table(book_table).select(*TRADE_COLUMNS)


def _days(first: str, last: str) -> list[dt.date]:
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def roll_forward(
    spark: SparkSession,
    events: DataFrame,
    initial: DataFrame,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    root: str | None = None,
    rejected_at=RUN_TIMESTAMP,
) -> DataFrame:
    """Run one daily reconciliation per day, each against the previous day's state.

    Day ``D`` takes the events published on ``D`` (UTC) with process date
    ``D``; touched trades take their final row and every state row gets its
    status for ``D``. Each day's state and rejections are written under
    ``root`` (``state/state_date=D``, ``rejected/run_date=D``) and the next day
    reads the written state, so lineage stays one day long.
    """
    root = root or fresh_dir(spark, "rollforward")
    state = initial.select(*TRADE_COLUMNS)
    for day in _days(first_day, last_day):
        todays = events.where(F.to_date("publish_ts") == F.lit(day.isoformat()).cast("date"))
        tagged = rc.tag_events(todays, "ingest_seq").unionByName(rc.tag_stored(state, None))
        decisions = rc.decide(tagged, process_date=day)
        audit.audit_rows(rc.rejected(decisions), rejected_at).write.mode("errorifexists").parquet(
            f"{root}/rejected/run_date={day.isoformat()}"
        )
        path = f"{root}/state/state_date={day.isoformat()}"
        rc.settle(tagged, process_date=day, scope="all").write.mode("errorifexists").parquet(path)
        state = spark.read.parquet(path)
    return state


def daily_states(
    events: DataFrame, initial: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY
) -> DataFrame:
    """The state after every daily run, all days in one pass: state_date plus the 11 columns."""
    held = held_states(events, initial, first_day, last_day)
    days = held.select("row", F.explode(F.sequence("from_date", "to_date")).alias("state_date"))
    return days.select("state_date", *state_on("row", "state_date"))


def state_on(row: str, day: str) -> list[Column]:
    """The trade columns of a held ``row`` on one of its days, with the status of that day."""
    return [rc.expiry_status(F.col(f"{row}.maturity_date"), F.col(day)).alias(c) if c == "status" else F.col(f"{row}.{c}").alias(c) for c in TRADE_COLUMNS]


def held_states(events: DataFrame, initial: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """The rows that trades have after the daily runs: trade_id, row, and from_date and to_date, its days.

    The state after day ``D`` is the best of the stored row and the events
    accepted on or before ``D``: accepted versions never decrease, so this is a
    running maximum over days. Each trade's day-by-day maxima come from a
    window over at most one row per day, and every state holds until the next
    day that changes it. A row's own status is not that of its days: see ``state_on``.
    """
    tagged, dec = daily_decisions(events, initial, first_day, last_day)
    rank = ["version", "src", "run_date", "updated_at", "seq"]
    row = F.struct(*[F.col(c) for c in TRADE_COLUMNS]).alias("row")
    accepted = rc.accepted(dec).select("run_date", "src", "seq", *TRADE_COLUMNS)
    stored = tagged.where(F.col("src") == 0).select("run_date", "src", "seq", *TRADE_COLUMNS)
    per_day = accepted.unionByName(stored).groupBy("trade_id", "run_date").agg(
        F.max(F.struct(*[F.col(c) for c in rank], row)).alias("_best")
    )
    by_day = Window.partitionBy("trade_id").orderBy(F.col("run_date").asc_nulls_first())
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    held = per_day.select(
        "trade_id",
        F.max("_best").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_state"),
        F.coalesce(F.col("run_date"), first).alias("from_date"),
        F.coalesce(F.date_sub(F.lead("run_date").over(by_day), 1), last).alias("to_date"),
    )
    return held.where(F.col("from_date") <= F.col("to_date")).select("trade_id", F.col("_state.row").alias("row"), "from_date", "to_date")


def book_state_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored book after each daily run of the week, one row per (day, trade)."""
    initial = rc.latest_stored(tables.trade_snapshot(spark, tables_dir))
    return daily_states(tables.trade_events(spark, tables_dir), initial)


def daily_rollforward(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The stored book rolled forward over a week of daily runs.

    Every day's state is written (one ``state_date`` partition per day) by a
    single job; the result is the state after the last day, read back from
    its partition.
    """
    root = root or fresh_dir(spark, "rollforward")
    states = book_state_by_day(spark, tables_dir)
    states.write.mode("errorifexists").partitionBy("state_date").parquet(f"{root}/state")
    last = spark.read.parquet(f"{root}/state").where(F.col("state_date") == F.lit(LAST_DAY).cast("date"))
    return last.select(*TRADE_COLUMNS)


def daily_decisions(events: DataFrame, initial: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY):
    """Decisions of all daily runs in one pass.

    Sequential daily runs equal one run whose order is (publish day,
    updated_at, version, arrival) and whose maturity test uses each event's
    own publish day: the state carried between days is exactly the running
    version maximum and the last accepted row.
    """
    day = F.to_date("publish_ts")
    inside = (day >= F.lit(first_day).cast("date")) & (day <= F.lit(last_day).cast("date"))
    ev = events.where(inside).withColumn("run_date", day)
    tagged = rc.tag_events(ev, "ingest_seq", extra=["run_date"]).unionByName(
        rc.tag_stored(initial.withColumn("run_date", F.lit(None).cast("date")), None, extra=["run_date"])
    )
    order = ("run_date", "updated_at", "version", "seq")
    chunk = [F.col("run_date"), rc.minute_bucket("updated_at")]
    return tagged, rc.decide(tagged, process_date=F.col("run_date"), order=order, chunk=chunk)


def daily_rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejections per run day, reason and portfolio over a week of daily runs."""
    initial = rc.latest_stored(tables.trade_snapshot(spark, tables_dir))
    _, dec = daily_decisions(tables.trade_events(spark, tables_dir), initial)
    rej = dec.where(F.col("decision").isin(INVALID_MATURITY_DATE, LOWER_VERSION))
    return rej.groupBy("run_date", F.col("decision").alias("reason"), "portfolio").agg(
        F.count(F.lit(1)).alias("n_rejected"), F.countDistinct("trade_id").alias("n_trades")
    )
