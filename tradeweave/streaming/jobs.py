"""Streaming jobs over the broker messages, landed lines and trade events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import trade_json
from ..operators import audit, reconcile as rc
from ..operators.bi import exact_sum
from ..schema import (
    AUDIT_SCHEMA,
    EVENT_SCHEMA,
    LANDING_SCHEMA,
    MESSAGE_SCHEMA,
    TRADE_COLUMNS,
    TRADE_SCHEMA,
)
from ..session import fresh_dir
from ..sources import files, landing, messages
from ..sources.tables import table_path
from . import closing, runtime

def ingest_messages(
    spark: SparkSession,
    source: str | None,
    root: str | None = None,
    once: bool = False,
    max_files: int | None = None,
    broker_format: str | None = None,
    broker_options: dict | None = None,
) -> DataFrame:
    """Consume the message stream into exactly-once batch folders; returns everything committed."""
    root = root or fresh_dir(spark, "message-stream")
    stream = runtime.message_stream(spark, source, broker_format, broker_options, max_files)
    runtime.run(stream, runtime.append_sink(f"{root}/out"), f"{root}/checkpoint", once=once)
    return runtime.read_batches(spark, f"{root}/out", MESSAGE_SCHEMA).select(*MESSAGE_SCHEMA.fieldNames())


def scan_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade message subscription consumed as a stream, as stored."""
    return ingest_messages(spark, table_path(tables_dir, "trade_messages"))


def ingest_landing(
    spark: SparkSession, source: str, root: str | None = None, once: bool = False, max_files: int | None = None
) -> DataFrame:
    """Landed event lines ingested incrementally: valid lines typed, invalid ones quarantined."""
    root = root or fresh_dir(spark, "landing-stream")
    stream = runtime.read_stream(spark, source, LANDING_SCHEMA, max_files).where(
        F.col("file_name").startswith(landing.EVENTS_PREFIX)
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = landing.decoded(batch).persist()
        runtime.write_once(
            decoded.where(F.col("reason").isNull()).select("file_name", "line_no", *TRADE_COLUMNS),
            runtime.batch_folder(f"{root}/valid", batch_id),
        )
        runtime.write_once(
            decoded.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
            runtime.batch_folder(f"{root}/quarantine", batch_id),
        )
        decoded.unpersist()

    runtime.run(stream, on_batch, f"{root}/checkpoint", once=once)
    schema = T.StructType([LANDING_SCHEMA["file_name"], LANDING_SCHEMA["line_no"]] + TRADE_SCHEMA.fields)
    return runtime.read_batches(spark, f"{root}/valid", schema).select(*schema.fieldNames())


def ingest_landed_files(
    spark: SparkSession,
    path: str,
    root: str | None = None,
    out: str | None = None,
    once: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Landed JSON-lines event files ingested as they arrive, straight from storage.

    The file source commits whole files to a micro-batch, so each file's lines
    are numbered inside the batch that reads it; valid lines are typed and the
    rest quarantined, exactly once per file.
    """
    out = out or fresh_dir(spark, "landed-file-stream")
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = files.with_locations(reader.text(path))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines = files.number_lines(files.with_positions(batch), root).where(F.col("file_name").startswith(landing.EVENTS_PREFIX))
        decoded = landing.decoded(lines).persist()
        runtime.write_once(
            decoded.where(F.col("reason").isNull()).select("file_name", "line_no", *TRADE_COLUMNS),
            runtime.batch_folder(f"{out}/valid", batch_id),
        )
        runtime.write_once(
            decoded.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
            runtime.batch_folder(f"{out}/quarantine", batch_id),
        )
        decoded.unpersist()

    runtime.run(stream, on_batch, f"{out}/checkpoint", once=once)
    schema = T.StructType([LANDING_SCHEMA["file_name"], LANDING_SCHEMA["line_no"]] + TRADE_SCHEMA.fields)
    return runtime.read_batches(spark, f"{out}/valid", schema).select(*schema.fieldNames())


def stream_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed event files ingested as a stream."""
    return ingest_landing(spark, table_path(tables_dir, "landing_lines"))


def dedupe_messages(
    spark: SparkSession,
    source: str,
    delay: str = "1 hour",
    root: str | None = None,
    once: bool = False,
    max_files: int | None = None,
    broker_format: str | None = None,
    broker_options: dict | None = None,
) -> DataFrame:
    """Drop redelivered messages; dedupe state is bounded by a publish-time watermark.

    A redelivery repeats the whole message, publish time included, so keying
    the dedupe on (msg_id, publish_ts) lets the watermark evict old keys.
    """
    root = root or fresh_dir(spark, "dedupe-stream")
    stream = (
        runtime.message_stream(spark, source, broker_format, broker_options, max_files)
        .withWatermark("publish_ts", delay)
        .dropDuplicates(["msg_id", "publish_ts"])
    )
    runtime.run(stream, runtime.append_sink(f"{root}/out"), f"{root}/checkpoint", once=once)
    return runtime.read_batches(spark, f"{root}/out", MESSAGE_SCHEMA).select(*MESSAGE_SCHEMA.fieldNames())


def stream_dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message stream with broker redeliveries removed."""
    return dedupe_messages(spark, table_path(tables_dir, "trade_messages"))


QUARANTINE_SCHEMA = T.StructType(
    [
        MESSAGE_SCHEMA["msg_id"],
        MESSAGE_SCHEMA["publish_ts"],
        MESSAGE_SCHEMA["key"],
        T.StructField("value_text", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def route_messages(
    spark: SparkSession,
    source: str | None,
    root: str | None = None,
    once: bool = False,
    max_files: int | None = None,
    broker_format: str | None = None,
    broker_options: dict | None = None,
) -> str:
    """Decode the message stream: valid trades and the dead-letter output, per micro-batch.

    Returns the output root with ``valid/`` and ``dead_letter/`` batch folders.
    """
    root = root or fresh_dir(spark, "message-routing")
    stream = runtime.message_stream(spark, source, broker_format, broker_options, max_files)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        valid = ["msg_id", "publish_ts", *TRADE_COLUMNS]
        decoded = trade_json.for_outputs(messages.decoded(batch), valid, QUARANTINE_SCHEMA.fieldNames()).persist()
        runtime.write_once(
            decoded.where(F.col("reason").isNull()).select(*valid),
            runtime.batch_folder(f"{root}/valid", batch_id),
        )
        runtime.write_once(
            decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames()),
            runtime.batch_folder(f"{root}/dead_letter", batch_id),
        )
        decoded.unpersist()

    runtime.run(stream, on_batch, f"{root}/checkpoint", once=once)
    return root


def stream_quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter output of the message stream."""
    root = route_messages(spark, table_path(tables_dir, "trade_messages"))
    return runtime.read_batches(spark, f"{root}/dead_letter", QUARANTINE_SCHEMA).select(
        *QUARANTINE_SCHEMA.fieldNames()
    )


def count_windows(
    spark: SparkSession,
    stream: DataFrame,
    keys: list[str],
    counts: list[F.Column],
    root: str,
    finish: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Exact counts of every closed window of a stream, by window and ``keys``.

    Each window is counted once, when it closes. A later run with the same root
    adds the windows that have closed since. ``finish`` and ``every`` are those of ``closing.run``.
    """

    def on_closed(rows: DataFrame, tag: str) -> None:
        counted = rows.groupBy("window_start", *keys).agg(*counts)
        runtime.write_once(
            counted.select("window_start", closing.window_end().alias("window_end"), *counted.columns[1:]),
            runtime.batch_folder(f"{root}/counts", tag),
        )

    closing.run(spark, stream, root, on_closed, finish=finish, every=every)
    # The columns of a stream in which no window has closed yet.
    blank = spark.createDataFrame([], stream.schema).withColumn("window_start", F.lit(None).cast("timestamp"))
    blank = blank.withColumn("window_end", F.col("window_start")).groupBy("window_start", "window_end", *keys).agg(*counts)
    return runtime.read_batches(spark, f"{root}/counts", blank.schema).select(*blank.columns)


def tumbling_window(
    spark: SparkSession, tables_dir: str, root: str | None = None, finish: bool | None = None, every: str | None = None
) -> DataFrame:
    """Per five-minute publish-time window: messages, distinct messages and distinct keys.

    A run without a ``root`` can't be resumed, so its input ends with it. With a root,
    windows stay open for the next run unless ``finish`` closes them.
    """
    finish = root is None if finish is None else finish
    stream = runtime.read_stream(spark, table_path(tables_dir, "trade_messages"), MESSAGE_SCHEMA)
    counts = [
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("msg_id").alias("n_distinct_msgs"),
        F.countDistinct("key").alias("n_keys"),
    ]
    return count_windows(spark, stream.drop("value"), [], counts, root or fresh_dir(spark, "tumbling-window"), finish, every)


def stream_window_portfolio_volume(
    spark: SparkSession, tables_dir: str, root: str | None = None, finish: bool | None = None, every: str | None = None
) -> DataFrame:
    """Per five-minute publish-time window and portfolio: events, distinct trades, notional.

    ``root``, ``finish`` and ``every`` are those of ``tumbling_window``."""
    finish = root is None if finish is None else finish
    stream = runtime.read_stream(spark, table_path(tables_dir, "trade_events"), EVENT_SCHEMA)
    counts = [
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("trade_id").alias("n_trades"),
        exact_sum(F.col("quantity").cast("double") * F.col("price")).alias("notional"),
    ]
    columns = ["publish_ts", "portfolio", "trade_id", "quantity", "price"]
    return count_windows(spark, stream.select(*columns), ["portfolio"], counts, root or fresh_dir(spark, "portfolio-volume"), finish, every)


def with_watermark(events: DataFrame, delay_seconds: int) -> DataFrame:
    """Events with the ``watermark`` each one meets: the latest ``updated_at`` published strictly before it, less the delay.

    Maxima are carried over the minutes of publishing first, one small row each, and
    then within every minute, so no task sees the whole stream.
    """
    minute = F.floor(F.unix_seconds("publish_ts") / 60)
    timed = events.withColumn("_minute", minute).withColumn("_at", F.unix_micros("publish_ts"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = timed.groupBy("_minute").agg(F.max("updated_at").alias("_latest")).select("_minute", F.max("_latest").over(earlier).alias("_before"))
    within = Window.partitionBy("_minute").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("_before", F.max("updated_at").over(within))
    marked = timed.join(minutes, "_minute").withColumn("watermark", latest - F.make_interval(secs=F.lit(delay_seconds)))
    return marked.drop("_minute", "_at", "_before")


def late_event_drops(spark: SparkSession, tables_dir: str, root: str | None = None, delay_seconds: int = 600) -> DataFrame:
    """Per window of ``updated_at``, the events that a stream drops as later than its watermark.

    The dropped events themselves are kept under ``late/`` in ``root``, one folder for
    each state of the input. A later run with the same root takes in what has arrived
    since and judges everything anew.
    """
    root = root or fresh_dir(spark, "late-drops")
    stream = runtime.read_stream(spark, table_path(tables_dir, "trade_events"), EVENT_SCHEMA)
    runtime.run(stream, runtime.append_sink(f"{root}/landed"), f"{root}/checkpoint")
    events = runtime.read_batches(spark, f"{root}/landed", EVENT_SCHEMA).select(*EVENT_SCHEMA.fieldNames())
    marked = with_watermark(events, delay_seconds).withColumn("window_start", closing.window_start("updated_at"))
    judged = marked.withColumn("dropped", F.coalesce(closing.window_end() <= F.col("watermark"), F.lit(False)))
    last = max(map(int, runtime.attempts(spark, f"{root}/landed")), default=-1)
    folder = runtime.write_once(judged.where("dropped").drop("dropped"), runtime.batch_folder(f"{root}/late", last))
    dropped = spark.read.parquet(folder).groupBy("window_start").agg(F.count("*").alias("n_dropped"), F.countDistinct("trade_id").alias("n_trades"))
    every = events.groupBy(closing.window_start("updated_at").alias("window_start")).agg(F.count("*").alias("n"))
    return dropped.join(every, "window_start").select(
        "window_start", closing.window_end().alias("window_end"), "n_dropped", (F.col("n") - F.col("n_dropped")).alias("n_kept"), "n_trades"
    )


def approx_distinct_trades_per_window(
    spark: SparkSession, tables_dir: str, delay: str = "10 minutes", rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct trades per window, from a streaming aggregation with a fixed-size
    HyperLogLog++ state per window.

    Update mode emits each window's running estimate per micro-batch; the
    batch folders keep every emission and the latest one per window is the
    estimate once the window has closed (watermark eviction bounds the state).
    """
    root = fresh_dir(spark, "approx-distinct")
    stream = runtime.read_stream(spark, table_path(tables_dir, "trade_events"), EVENT_SCHEMA)
    agg = (
        stream.withWatermark("publish_ts", delay)
        .groupBy(F.window("publish_ts", closing.WINDOW).alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("trade_id", rsd).cast("double").alias("n_trades_est"))
        .select(F.col("w.start").alias("window_start"), "n_rows", "n_trades_est")
    )
    runtime.run(agg, runtime.append_sink(f"{root}/out"), f"{root}/checkpoint", output_mode="update")
    schema = T.StructType(
        [T.StructField("window_start", T.TimestampType()), T.StructField("n_rows", T.LongType()),
         T.StructField("n_trades_est", T.DoubleType())]
    )
    rows = runtime.read_batches(spark, f"{root}/out", schema)
    latest = rows.groupBy("window_start").agg(F.max(F.struct("batch", "n_rows", "n_trades_est")).alias("_l"))
    return latest.select("window_start", F.col("_l.n_rows").alias("n_rows"), F.col("_l.n_trades_est").alias("n_trades_est"))



# SQL statements of the results (DuckDB dialect) over views named after the
# tables, once every window has closed.
_WINDOW = "time_bucket(INTERVAL 5 MINUTE, publish_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')"

TUMBLING_WINDOW_SQL = f"""
SELECT {_WINDOW} AS window_start, {_WINDOW} + INTERVAL 5 MINUTE AS window_end, count(*) AS n_messages,
       count(DISTINCT msg_id) AS n_distinct_msgs, count(DISTINCT key) AS n_keys
FROM trade_messages GROUP BY 1
"""

PORTFOLIO_VOLUME_SQL = f"""
SELECT {_WINDOW} AS window_start, {_WINDOW} + INTERVAL 5 MINUTE AS window_end, portfolio, count(*) AS n_events,
       count(DISTINCT trade_id) AS n_trades,
       CAST(sum(CAST(CAST(quantity AS DOUBLE) * price AS DECIMAL(38, 6))) AS DOUBLE) AS notional
FROM trade_events GROUP BY 1, 3
"""

SCAN_EVENT_STREAM_SQL = "SELECT msg_id, publish_ts, key, value FROM trade_messages"

DEDUPE_MESSAGES_SQL = "SELECT DISTINCT msg_id, publish_ts, key, value FROM trade_messages"

LATE_DROPS_SQL = """
WITH met AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, updated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         max(updated_at) OVER (ORDER BY epoch_us(publish_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 MINUTE AS watermark
  FROM trade_events
), judged AS (SELECT *, coalesce(window_start + INTERVAL 5 MINUTE <= watermark, false) AS late FROM met)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) FILTER (late) AS n_dropped,
       count(*) FILTER (NOT late) AS n_kept, count(DISTINCT trade_id) FILTER (late) AS n_trades
FROM judged GROUP BY 1 HAVING count(*) FILTER (late) > 0
"""
