"""Stream sources, exactly-once batch sinks and a run-until-caught-up runner."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..schema import MESSAGE_SCHEMA
from ..session import use_utc
from ..sources import sinks

#: Folder of the marker files that commit batches, beside the batch folders.
COMMITS = "_commits"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file becomes a one-file glob."""
    fs, p = sinks._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path + "*"
    return path


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files under ``path`` as an unbounded stream with a fixed schema."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def as_messages(broker: DataFrame, id_col: str = "offset", time_col: str = "timestamp") -> DataFrame:
    """Map a broker frame (key and value as bytes, a message id, a publish time)
    onto the message schema: msg_id, publish_ts, key (UTF-8 text), value."""
    return broker.select(
        F.col(id_col).cast("long").alias("msg_id"),
        F.col(time_col).cast("timestamp").alias("publish_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )


def message_stream(
    spark: SparkSession,
    path: str | None = None,
    broker_format: str | None = None,
    broker_options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The trade message stream: a broker subscription when one is configured
    (for example ``broker_format="kafka"`` with its options), else Parquet
    message files under ``path``. The subscription wins when both are given."""
    if broker_format:
        use_utc(spark)
        return as_messages(spark.readStream.format(broker_format).options(**(broker_options or {})).load())
    if path is None:
        raise ValueError("either a message path or a broker subscription is required")
    return read_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def attempts(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder of the finished attempt at each committed batch under ``root``, from one listing."""
    fs, marks = sinks._fs(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(marks):
        return {}
    done = (status.getPath().getName().split("@") for status in fs.listStatus(marks))
    return {batch: f"{batch_folder(root, batch)}/attempt={name}" for batch, name in done}


def attempt(spark: SparkSession, folder: str) -> str | None:
    """Folder of the finished attempt at one batch, or None while there is none."""
    root, batch = folder.rsplit("/batch=", 1)
    fs, pattern = sinks._fs(spark, f"{root}/{COMMITS}/{batch}@*")
    done = [status.getPath().getName().split("@")[1] for status in (fs.globStatus(pattern) or [])]
    return f"{folder}/attempt={done[0]}" if done else None


def write_once(df: DataFrame, folder: str, save: Callable[[DataFrame, str], None] | None = None) -> str:
    """Write ``df`` as one batch unless an earlier attempt committed it; returns the attempt's folder.

    Each attempt writes a folder of its own, and an empty marker file named after it
    commits the batch. So what a failed attempt left behind is never read, and
    nothing has to be deleted. ``save`` writes the rows to a folder (default: Parquet).
    """
    spark = df.sparkSession
    done = attempt(spark, folder)
    if done:
        return done
    name = uuid.uuid4().hex[:12]
    target = f"{folder}/attempt={name}"
    if save:
        save(df, target)
    else:
        df.write.parquet(target)
    root, batch = folder.rsplit("/batch=", 1)
    fs, mark = sinks._fs(spark, f"{root}/{COMMITS}/{batch}@{name}")
    if not fs.createNewFile(mark):
        raise RuntimeError(f"could not commit {target}")
    return target


def batch_folder(root: str, batch_id) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def run(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    once: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Run a ``foreachBatch`` stream until it has consumed everything available.

    With ``every``, such as "30 seconds", the stream goes on instead: it takes in what
    has arrived at that interval until its query is stopped. ``once`` processes a
    single micro-batch (used to stop mid-stream and resume from the checkpoint).
    """
    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    trigger = {"processingTime": every} if every else {"once": True} if once else {"availableNow": True}
    query = writer.trigger(**trigger).start()
    query.awaitTermination()
    return query


def append_sink(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch to its own folder, exactly once."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, batch_folder(root, batch_id))

    return on_batch


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Everything the committed micro-batches wrote under ``root``, plus ``batch``."""
    folders = attempts(spark, root).values()
    if not folders:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
    return spark.read.option("basePath", root).parquet(*folders)
