"""Working on the publish-time windows of a stream once each is complete.

Micro-batches follow the arrival of files or broker offsets, not windows. So rows
land first, and a window is released when its end has passed the watermark (the
latest publish time seen minus the allowed delay). What a job computes is then the
same however the rows were spread over micro-batches.

A root folder holds ``landed/`` (the rows), ``emitted/`` (progress, one small row per
release) and ``late/`` (rows that came after the release of their window).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import WINDOW_SECONDS
from . import runtime

WINDOW = f"{WINDOW_SECONDS} seconds"
#: Prefix of the release that closes a run, before the last micro-batch's number.
FINAL = "final-"

OPEN_BATCH = T.StructType([T.StructField("batch", T.StringType()), T.StructField("max_end", T.TimestampType())])
MARK_SCHEMA = T.StructType(
    [
        T.StructField("max_publish_ts", T.TimestampType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("open", T.ArrayType(OPEN_BATCH)),
    ]
)


def window_start(ts: str) -> F.Column:
    """Start of the epoch-aligned five-minute window holding ``ts``."""
    return F.window(F.col(ts), WINDOW).start


def window_end(start: str = "window_start") -> F.Column:
    return F.col(start) + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")


def release_order(tag: str) -> tuple[int, bool]:
    """Releases by micro-batch, each run's closing one after its last micro-batch."""
    return int(tag.removeprefix(FINAL)), tag.startswith(FINAL)


def land(rows: DataFrame, root: str, batch_id: int) -> None:
    """Keep a micro-batch's rows, which have ``publish_ts``, with their window's start."""
    tagged = rows.withColumn("window_start", window_start("publish_ts")).sortWithinPartitions("window_start")
    runtime.write_once(tagged, runtime.batch_folder(f"{root}/landed", batch_id))


def _latest(times: list) -> dt.datetime | None:
    return max((t for t in times if t is not None), default=None)


def _last_release(spark: SparkSession, emitted: str, batch_id: int | None) -> tuple[str | None, str | None]:
    """Tag and folder of the release before a micro-batch's, or of the last one for None.

    Micro-batches are numbered without gaps, so the release before is looked up by its
    name, however many there have been.
    """
    if batch_id:
        for tag in (f"{FINAL}{batch_id - 1}", str(batch_id - 1)):
            folder = runtime.attempt(spark, runtime.batch_folder(emitted, tag))
            if folder:
                return tag, folder
    releases = runtime.attempts(spark, emitted)
    last = max(releases, key=release_order, default=None)
    return last, releases.get(last)


def release(
    spark: SparkSession,
    root: str,
    batch_id: int | None,
    on_closed: Callable[[DataFrame, str], None],
    delay_seconds: int = WINDOW_SECONDS,
    complete_to: dt.datetime | None = None,
) -> None:
    """Hand the rows of all windows closed since the last release to ``on_closed``.

    Call it after landing micro-batch ``batch_id``, or with None when the input has
    ended: every window seen so far then closes. ``on_closed`` gets the rows and the
    release's tag; it may be called again with the same rows and tag after a failure.
    A source that knows up to when its rows are complete says so in ``complete_to``;
    otherwise that is the latest publish time seen less the allowed delay.
    Only landed batches that may still hold rows of open windows are read, so the
    work per release does not grow with the length of the stream.
    """
    last, folder = _last_release(spark, f"{root}/emitted", batch_id)
    seen, passed, still_open = None, None, []
    if folder:
        mark = spark.read.schema(MARK_SCHEMA).parquet(folder).first()
        seen, passed, still_open = mark.max_publish_ts, mark.watermark, [(o.batch, o.max_end) for o in mark.open]
    if batch_id is None:
        if last is None or last.startswith(FINAL):
            return
        tag = f"{FINAL}{last}"
        # Up to the last window seen, so that a resumed stream goes on from there.
        watermark = _latest([passed, *(end for _, end in still_open)])
    else:
        tag = str(batch_id)
        if runtime.attempt(spark, runtime.batch_folder(f"{root}/emitted", tag)):
            return
        landed = spark.read.parquet(runtime.attempt(spark, runtime.batch_folder(f"{root}/landed", tag)))
        late = window_end() <= F.lit(passed).cast("timestamp")
        stats = landed.agg(F.max("publish_ts"), F.max(window_end()), F.count_if(late)).first()
        if stats[2]:
            runtime.write_once(landed.where(late), runtime.batch_folder(f"{root}/late", tag))
        if stats[1] is not None:
            still_open.append((tag, stats[1]))
        seen = _latest([seen, stats[0]])
        watermark = _latest([passed, complete_to or (seen and seen - dt.timedelta(seconds=delay_seconds))])
    if still_open and watermark != passed:
        folders = (runtime.attempt(spark, runtime.batch_folder(f"{root}/landed", b)) for b, _ in still_open)
        rows = spark.read.parquet(*folders).where(window_end() <= F.lit(watermark))
        if passed is not None:
            rows = rows.where(window_end() > F.lit(passed))
        if not rows.isEmpty():
            on_closed(rows, tag)
    still_open = [(b, end) for b, end in still_open if watermark is None or end > watermark]
    progress = spark.createDataFrame([(seen, watermark, still_open)], MARK_SCHEMA)
    runtime.write_once(progress.coalesce(1), runtime.batch_folder(f"{root}/emitted", tag))


def run(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    on_closed: Callable[[DataFrame, str], None],
    keep: Callable[[DataFrame, int], None] | None = None,
    delay_seconds: int = WINDOW_SECONDS,
    once: bool = False,
    finish: bool = False,
    every: str | None = None,
) -> None:
    """Land a stream and release its windows as they close, until the input is consumed.

    ``keep`` lands a micro-batch by calling ``land``; by default all its rows are kept.
    A later run with the same root goes on with what has arrived since, also within
    windows that were still open. ``finish`` says that the input has ended for good:
    the remaining windows close, and anything that comes for them later is late.
    With ``every`` the stream keeps running until its query is stopped.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if keep:
            keep(batch, batch_id)
        else:
            land(batch, root, batch_id)
        release(spark, root, batch_id, on_closed, delay_seconds)

    runtime.run(stream, on_batch, f"{root}/checkpoint", once=once, every=every)
    if finish:
        release(spark, root, None, on_closed, delay_seconds)
