"""Streaming reconciliation jobs.

``windowed``: every publish-time window is reconciled on its own when it closes,
against the snapshot fixed at launch, and its valid rows and rejections are appended.

``carry_state``: closed windows are reconciled in time order against the latest
curated book and merged into it. There is one book version per release of windows,
so a replayed micro-batch reads the version from before it and rewrites nothing an
earlier attempt committed.

``event_time``: typed events are reconciled as in ``windowed``, but in windows of
``updated_at`` and without a record of rejections.

In all, rows that arrive after their window was released are kept in ``late/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import trade_json
from ..operators import audit, reconcile as rc
from ..operators.windows import reconcile_windows
from ..schema import AUDIT_SCHEMA, EVENT_SCHEMA, TRADE_COLUMNS, TRADE_SCHEMA, WINDOW_SECONDS
from ..plans import PROCESS_DATE, RUN_TIMESTAMP
from ..session import fresh_dir, fresh_table_name
from ..sources import messages, sinks, tables
from ..sources.tables import table_path
from . import closing, runtime
from .jobs import QUARANTINE_SCHEMA

VALID_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType())]
    + TRADE_SCHEMA.fields
)
REJECTED_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType())] + AUDIT_SCHEMA.fields)


def reconcile_closed(landed: DataFrame, stored: DataFrame, process_date, run_ts):
    """Each (window, trade) reconciled on its own, seeded by the trade's stored row.

    Returns (valid rows with window bounds, audit rows with window start, the
    persisted decision frame both come from; unpersist it after writing).
    """
    keys = ["window_start", "trade_id"]
    events = rc.tag_events(landed, "msg_id", extra=["window_start"])
    groups = landed.select(*keys).distinct()
    seeds = rc.tag_stored(groups.join(stored, "trade_id"), None, extra=["window_start"])
    # Both outputs are routed from one decision frame, kept for the two writes.
    # A (window, trade) group is bounded by the window length: no hot-key split.
    dec = rc.decide(events.unionByName(seeds), keys=keys, process_date=process_date, hot_rows=None).persist()
    valid = rc.settle_from_decisions(dec, seeds, keys=keys, process_date=process_date).select(
        "window_start", closing.window_end().alias("window_end"), *TRADE_COLUMNS
    )
    rejected = rc.rejected(dec).select(
        "window_start",
        "trade_id",
        "version",
        F.col("decision").alias("reason"),
        audit.run_timestamp(run_ts).alias("rejected_at"),
        audit.payload(),
    )
    return valid, rejected, dec


def land_trades(batch: DataFrame, root: str, batch_id: int, seq: str = "msg_id") -> None:
    """Decode a micro-batch of messages once: valid trades land, the rest go to ``dead_letter/``."""
    columns = ["msg_id", "publish_ts", *TRADE_COLUMNS]
    decoded = trade_json.for_outputs(messages.decoded(batch), columns, QUARANTINE_SCHEMA.fieldNames()).persist()
    valid = decoded.where(F.col("reason").isNull())
    closing.land(valid.select(F.col("msg_id").alias(seq), "publish_ts", *TRADE_COLUMNS), root, batch_id)
    runtime.write_once(
        decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames()),
        runtime.batch_folder(f"{root}/dead_letter", batch_id),
    )
    decoded.unpersist()


def windowed(
    spark: SparkSession,
    source: str | None,
    snapshot: DataFrame,
    process_date,
    run_ts,
    delay_seconds: int = WINDOW_SECONDS,
    root: str | None = None,
    once: bool = False,
    finish: bool = False,
    every: str | None = None,
    max_files: int | None = None,
    broker_format: str | None = None,
    broker_options: dict | None = None,
    valid_table: str | None = None,
    audit_table: str | None = None,
) -> str:
    """Run the windowed streaming reconciliation; returns its output root with
    ``valid/``, ``rejected/``, ``dead_letter/``, ``landed/`` and ``late/`` batch folders.

    Rows also appear in ``valid_table`` and ``audit_table`` as their windows close, if
    these are named; several streams may append to the same tables. A later run with
    the same root goes on with what has arrived since. ``finish`` closes the windows
    left when the input has ended for good; with ``every`` the stream keeps running."""
    root = (root or fresh_dir(spark, "windowed-reconcile")).rstrip("/")
    stored = spark.read.parquet(
        runtime.write_once(rc.latest_stored(snapshot), runtime.batch_folder(f"{root}/stored", 0))
    )

    def on_closed(rows: DataFrame, tag: str) -> None:
        valid, rejected, decisions = reconcile_closed(rows, stored, process_date, run_ts)
        outputs = (("valid", valid, VALID_SCHEMA, valid_table), ("rejected", rejected, REJECTED_SCHEMA, audit_table))
        for name, out, schema, table in outputs:
            folder = runtime.write_once(out, runtime.batch_folder(f"{root}/{name}", tag))
            if table:
                stream = root.rsplit("/", 1)[-1]
                sinks.attach_folder(spark, table, schema, folder, fresh_dir(spark, table), stream=stream, batch=tag)
        decisions.unpersist()

    stream = runtime.message_stream(spark, source, broker_format, broker_options, max_files)
    closing.run(spark, stream, root, on_closed, lambda batch, i: land_trades(batch, root, i), delay_seconds, once, finish, every)
    return root


def windowed_valid(spark: SparkSession, root: str) -> DataFrame:
    return runtime.read_batches(spark, f"{root}/valid", VALID_SCHEMA).select(*VALID_SCHEMA.fieldNames())


def windowed_rejected(spark: SparkSession, root: str) -> DataFrame:
    return runtime.read_batches(spark, f"{root}/rejected", REJECTED_SCHEMA).select(*REJECTED_SCHEMA.fieldNames())


def carry_state(
    spark: SparkSession,
    source: str | None,
    initial_book: DataFrame,
    process_date,
    run_ts,
    root: str | None = None,
    max_files: int | None = None,
    once: bool = False,
    finish: bool = False,
    every: str | None = None,
    buckets: int | None = None,
    delay_seconds: int = WINDOW_SECONDS,
    broker_format: str | None = None,
    broker_options: dict | None = None,
) -> str:
    """Reconcile each window of trade events, in time order, against the latest book and merge it in.

    ``source`` holds typed trade events; a broker subscription, if configured, brings
    them as messages instead. Book versions live in ``book/`` (``batch=-1`` is the
    initial book), bucketed by trade_id, so joining events with the book and merging
    into it shuffle only the events. Rejections go to ``audit/``. Returns the output root.
    """
    root = (root or fresh_dir(spark, "carry-state")).rstrip("/")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    save = bucketed_writer(n)
    runtime.write_once(initial_book.select(*TRADE_COLUMNS), runtime.batch_folder(f"{root}/book", -1), save)

    def on_closed(rows: DataFrame, tag: str) -> None:
        merge_windows(rows, root, tag, process_date, run_ts, n)

    if broker_format:
        stream = runtime.message_stream(spark, None, broker_format, broker_options)

        def keep(batch: DataFrame, batch_id: int) -> None:
            land_trades(batch, root, batch_id, seq="ingest_seq")

    else:
        stream, keep = runtime.read_stream(spark, source, EVENT_SCHEMA, max_files), None
    closing.run(spark, stream, root, on_closed, keep, delay_seconds, once, finish, every)
    return root


def merge_windows(rows: DataFrame, root: str, tag: str, process_date, run_ts, buckets: int, seq: str | F.Column = "ingest_seq") -> str:
    """Merge closed windows into the book version before release ``tag``; returns the folder of their rejections."""
    spark = rows.sparkSession
    books = runtime.attempts(spark, f"{root}/book")
    before = max((b for b in books if closing.release_order(b) < closing.release_order(tag)), key=closing.release_order)
    book, table = read_book_version(spark, books[before], buckets)
    decisions, new_book = reconcile_windows(rows, book, process_date, seq)
    rejected = audit.audit_rows(rc.rejected(decisions), run_ts)
    folder = runtime.write_once(rejected, runtime.batch_folder(f"{root}/audit", tag))
    runtime.write_once(new_book, runtime.batch_folder(f"{root}/book", tag), bucketed_writer(buckets))
    spark.sql(f"DROP TABLE {table}")
    return folder


def bucketed_writer(buckets: int):
    """Writes a book version to a folder, bucketed and sorted by trade_id."""

    def save(book: DataFrame, folder: str) -> None:
        staging = fresh_table_name("book_version")
        book.write.format("parquet").bucketBy(buckets, "trade_id").sortBy("trade_id").option("path", folder).saveAsTable(staging)
        # The catalog entry only named the new folder; the folder itself stays.
        book.sparkSession.sql(f"DROP TABLE {staging}")

    return save


def read_book_version(spark: SparkSession, folder: str, buckets: int) -> tuple[DataFrame, str]:
    """A committed book version as a bucketed table; returns (frame, table name to drop after use)."""
    table = fresh_table_name("book_read")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRADE_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (trade_id) SORTED BY (trade_id) "
        f"INTO {buckets} BUCKETS LOCATION '{folder}'"
    )
    return spark.table(table).select(*TRADE_COLUMNS), table


def carry_state_book(spark: SparkSession, root: str) -> DataFrame:
    """The latest book version."""
    books = runtime.attempts(spark, f"{root}/book")
    return spark.read.parquet(books[max(books, key=closing.release_order)]).select(*TRADE_COLUMNS)


def carry_state_audit(spark: SparkSession, root: str) -> DataFrame:
    return runtime.read_batches(spark, f"{root}/audit", AUDIT_SCHEMA).select(*AUDIT_SCHEMA.fieldNames())


def event_time(
    spark: SparkSession,
    source: str,
    snapshot: DataFrame,
    process_date,
    delay: str = "10 minutes",
    root: str | None = None,
) -> DataFrame:
    """Streaming reconciliation in five-minute windows of ``updated_at``.

    In each (window, trade) the final row is the greater of the best eligible event
    and the stored row of the snapshot. A window closes once its end lies ``delay``
    before the latest update seen; the remaining ones close when the input ends.
    Events of windows that were already closed are kept in ``late/``.
    """
    root = root or fresh_dir(spark, "event-time-reconcile")
    d = rc.date_column(process_date)
    row = F.struct(*[F.col(c) for c in TRADE_COLUMNS]).alias("row")
    stored = rc.latest_stored(snapshot).select(
        "trade_id",
        F.struct(
            F.col("version"), F.lit(0).alias("src"), F.col("updated_at"), F.lit(None).cast("long").alias("seq"), row
        ).alias("stored"),
    )
    best = F.struct(F.col("version"), F.lit(1).alias("src"), F.col("updated_at"), F.col("ingest_seq").alias("seq"), row)

    def keep(batch: DataFrame, batch_id: int) -> None:
        closing.land(batch.withColumn("publish_ts", F.col("updated_at")), root, batch_id)

    def on_closed(rows: DataFrame, tag: str) -> None:
        events = rows.groupBy("window_start", "trade_id").agg(F.max(F.when(F.col("maturity_date") >= d, best)).alias("ev"))
        final = events.join(stored, "trade_id", "left").select(
            "window_start", closing.window_end().alias("window_end"), F.greatest("ev", "stored").alias("final")
        )
        out = final.where(F.col("final").isNotNull()).select(
            "window_start",
            "window_end",
            *[
                rc.expiry_status(F.col("final.row.maturity_date"), process_date).alias(c)
                if c == "status"
                else F.col(f"final.row.{c}").alias(c)
                for c in TRADE_COLUMNS
            ],
        )
        runtime.write_once(out, runtime.batch_folder(f"{root}/out", tag))

    events = runtime.read_stream(spark, source, EVENT_SCHEMA)
    seconds = spark.range(1).select(F.unix_seconds(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {delay}"))).first()[0]
    closing.run(spark, events, root, on_closed, keep, seconds, finish=True)
    return runtime.read_batches(spark, f"{root}/out", VALID_SCHEMA).select(*VALID_SCHEMA.fieldNames())


def stream_reconcile_windows(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE,
                             run_ts=RUN_TIMESTAMP, audit_table: str | None = None) -> DataFrame:
    """Windowed streaming reconciliation of trade messages against the launch-time snapshot.

    Rejections are appended to the audit table as windows close."""
    root = windowed(spark, table_path(tables_dir, "trade_messages"), tables.trade_snapshot(spark, tables_dir),
                    process_date, run_ts, finish=True, audit_table=audit_table or fresh_table_name("rejected_trades"))
    return windowed_valid(spark, root)


def stream_rejection_counts(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE,
                            run_ts=RUN_TIMESTAMP) -> DataFrame:
    """Rejections of the windowed streaming reconciliation, by window and reason."""
    root = windowed(spark, table_path(tables_dir, "trade_messages"), tables.trade_snapshot(spark, tables_dir),
                    process_date, run_ts, finish=True)
    return windowed_rejected(spark, root).groupBy("window_start", "reason").agg(
        F.count(F.lit(1)).alias("n_rejected"), F.countDistinct("trade_id").alias("n_trades")
    )


def stream_valid_to_table(spark: SparkSession, tables_dir: str, table: str | None = None,
                          process_date=PROCESS_DATE, run_ts=RUN_TIMESTAMP) -> DataFrame:
    """Windowed streaming reconciliation appended per closed window to the valid-trades table."""
    table = table or fresh_table_name("valid_trades")
    windowed(spark, table_path(tables_dir, "trade_messages"), tables.trade_snapshot(spark, tables_dir),
             process_date, run_ts, finish=True, valid_table=table)
    return spark.table(table).select(*TRADE_COLUMNS)


def stream_rejected_to_table(spark: SparkSession, tables_dir: str, table: str | None = None,
                             process_date=PROCESS_DATE, run_ts=RUN_TIMESTAMP) -> DataFrame:
    """Rejections of the windowed streaming reconciliation, appended per closed window to the audit table."""
    table = table or fresh_table_name("rejected_trades")
    windowed(spark, table_path(tables_dir, "trade_messages"), tables.trade_snapshot(spark, tables_dir),
             process_date, run_ts, finish=True, audit_table=table)
    return spark.table(table).select(*AUDIT_SCHEMA.fieldNames())


def stream_reconcile_carry_state(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE,
                                 run_ts=RUN_TIMESTAMP) -> DataFrame:
    """Micro-batch reconciliation of the event stream against the evolving curated book."""
    root = carry_state(spark, table_path(tables_dir, "trade_events"), tables.trade_book(spark, tables_dir),
                       process_date, run_ts, finish=True)
    return carry_state_book(spark, root)


def event_time_stream_reconcile(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Event-time windowed streaming reconciliation with a watermark on updated_at."""
    return event_time(spark, table_path(tables_dir, "trade_events"), tables.trade_snapshot(spark, tables_dir),
                      process_date)
