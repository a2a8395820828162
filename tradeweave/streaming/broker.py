"""The curated book kept up to date from a partitioned broker log.

A record is named by its partition and offset, not by its content. Within a partition
records come in the order they were published, but after a restart the broker may
deliver a stretch of them again. The job therefore keeps how far it got in every
partition: what lies beyond is new, and only the few records at or before that point
are looked up among those received. A window closes once every partition has passed
it, so no partition's records are late because another one is ahead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import trade_json
from ..plans import PROCESS_DATE, RUN_TIMESTAMP
from ..schema import AUDIT_SCHEMA, TRADE_COLUMNS
from ..session import fresh_dir, fresh_table_name
from ..sources import messages, sinks, tables
from ..sources.tables import table_path
from . import closing, runtime
from .reconcile import bucketed_writer, carry_state_book, merge_windows

RECORD = ["partition_id", "log_offset"]
LOG_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.LongType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)
DEAD_LETTER_SCHEMA = T.StructType([*LOG_SCHEMA.fields[:4], T.StructField("value_text", T.StringType()), T.StructField("reason", T.StringType())])
PROGRESS_SCHEMA = T.StructType(LOG_SCHEMA.fields[:3])


def as_records(broker: DataFrame) -> DataFrame:
    """A broker subscription's partition, offset, timestamp, key and value as log records."""
    names = ("partition", "offset", "timestamp", "key", "value")
    return broker.select(*(F.col(n).cast(f.dataType).alias(f.name) for n, f in zip(names, LOG_SCHEMA)))


def new_records(batch: DataFrame, root: str, progress: DataFrame) -> DataFrame:
    """The records of a micro-batch, each once, that no earlier one brought."""
    spark = batch.sparkSession
    reached = progress.select("partition_id", F.col("log_offset").alias("reached"))
    placed = batch.dropDuplicates(RECORD).join(F.broadcast(reached), "partition_id", "left")
    again = F.coalesce(F.col("log_offset") <= F.col("reached"), F.lit(False))
    doubtful = placed.where(again)
    first = doubtful.agg(F.min("log_offset")).first()[0]
    if first is None:
        return placed.drop("reached")
    received = runtime.read_batches(spark, f"{root}/records", T.StructType(LOG_SCHEMA.fields[:2]))
    unseen = doubtful.join(received.where(F.col("log_offset") >= first).select(*RECORD), RECORD, "left_anti")
    return placed.where(~again).unionByName(unseen).drop("reached")


def broker_to_book(
    spark: SparkSession,
    source: str | None,
    initial_book: DataFrame,
    partitions: int,
    process_date,
    run_ts,
    root: str | None = None,
    audit_table: str | None = None,
    max_files: int | None = None,
    once: bool = False,
    finish: bool = False,
    every: str | None = None,
    buckets: int | None = None,
    broker_format: str | None = None,
    broker_options: dict | None = None,
) -> str:
    """Reconcile each window of a partitioned log, in time order, against the latest book and merge it in.

    ``source`` holds log records as Parquet files, unless a broker subscription is
    configured. ``partitions`` is how many partitions the topic has: before all have
    sent something no window closes. Returns the output root with ``book/`` (one version per
    release), ``audit/`` (rejections), ``dead_letter/`` (records that are no valid
    trade), ``progress/`` and ``late/`` (records that came out of their partition's
    order, after their window had closed). Rejections are also added to ``audit_table``,
    if named. ``finish`` and ``every`` are those of ``closing.run``.
    """
    root = (root or fresh_dir(spark, "broker-to-book")).rstrip("/")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    runtime.write_once(initial_book.select(*TRADE_COLUMNS), runtime.batch_folder(f"{root}/book", -1), bucketed_writer(n))
    arrival = F.struct("publish_ts", *RECORD)

    def on_closed(rows: DataFrame, tag: str) -> None:
        rejected = merge_windows(rows, root, tag, process_date, run_ts, n, arrival)
        if audit_table:
            stream = root.rsplit("/", 1)[-1]
            sinks.attach_folder(spark, audit_table, AUDIT_SCHEMA, rejected, fresh_dir(spark, audit_table), stream=stream, batch=tag)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        before = runtime.attempt(spark, runtime.batch_folder(f"{root}/progress", batch_id - 1))
        progress = spark.read.schema(PROGRESS_SCHEMA).parquet(before) if before else spark.createDataFrame([], PROGRESS_SCHEMA)
        columns = [*RECORD, "publish_ts", *TRADE_COLUMNS]
        records = messages.decoded(new_records(batch, root, progress))
        decoded = trade_json.for_outputs(records, columns, DEAD_LETTER_SCHEMA.fieldNames()).persist()
        closing.land(decoded.where(F.col("reason").isNull()).select(*columns), root, batch_id)
        dead = decoded.where(F.col("reason").isNotNull()).select(*DEAD_LETTER_SCHEMA.fieldNames())
        runtime.write_once(dead, runtime.batch_folder(f"{root}/dead_letter", batch_id))
        runtime.write_once(decoded.select(*RECORD).sortWithinPartitions(*RECORD), runtime.batch_folder(f"{root}/records", batch_id))
        furthest = progress.unionByName(decoded.select(*PROGRESS_SCHEMA.fieldNames())).groupBy("partition_id").agg(F.max("log_offset").alias("log_offset"), F.max("publish_ts").alias("publish_ts"))
        folder = runtime.write_once(furthest.coalesce(1), runtime.batch_folder(f"{root}/progress", batch_id))
        decoded.unpersist()
        sent, slowest = spark.read.schema(PROGRESS_SCHEMA).parquet(folder).agg(F.count("*"), F.min("publish_ts")).first()
        complete_to = slowest if sent >= partitions else dt.datetime(1970, 1, 1)
        closing.release(spark, root, batch_id, on_closed, complete_to=complete_to)

    if broker_format:
        stream = as_records(spark.readStream.format(broker_format).options(**(broker_options or {})).load())
    else:
        stream = runtime.read_stream(spark, source, LOG_SCHEMA, max_files)
    runtime.run(stream, on_batch, f"{root}/checkpoint", once=once, every=every)
    if finish:
        closing.release(spark, root, None, on_closed)
    return root


def stream_broker_log_to_book(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE, run_ts=RUN_TIMESTAMP) -> DataFrame:
    """The curated book after every window of the broker log."""
    source = table_path(tables_dir, "broker_log")
    partitions = spark.read.parquet(source).select("partition_id").distinct().count()
    book = tables.trade_book(spark, tables_dir)
    root = broker_to_book(spark, source, book, partitions, process_date, run_ts, finish=True, audit_table=fresh_table_name("rejected_trades"))
    return carry_state_book(spark, root)
