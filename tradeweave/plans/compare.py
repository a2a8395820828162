"""Jobs that reconcile the same events in two ways and report where the results differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reconcile as rc
from ..schema import TRADE_COLUMNS
from ..session import ensure_checkpoint_dir, fresh_dir
from ..sources import messages, tables
from ..streaming.closing import window_start
from . import PROCESS_DATE
from .curation import FIRST_DAY, LAST_DAY, held_states, state_on


def last_window_rows(windows: DataFrame) -> DataFrame:
    """One row per trade from separately reconciled windows: in time order, each
    replaces the one before if its version is equal or higher."""
    last = F.max(F.struct("version", "window_start", F.struct(*TRADE_COLUMNS).alias("row"))).alias("last")
    return windows.groupBy("trade_id").agg(last).select("last.row.*")


def differing_trades(streamed: DataFrame, batch: DataFrame) -> DataFrame:
    """Trades whose two rows differ, with the names of the columns that do (null equals only null)."""
    s, b = (df.select("trade_id", F.struct(*TRADE_COLUMNS[1:]).alias(name)) for df, name in ((streamed, "s"), (batch, "b")))
    names = [F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in TRADE_COLUMNS[1:]]
    return s.join(b, "trade_id").select(
        "trade_id",
        F.col("b.version").alias("version"),
        F.col("s.updated_at").alias("streamed_updated_at"),
        F.col("b.updated_at").alias("batch_updated_at"),
        F.array_compact(F.array(*names)).alias("differing"),
    ).where(F.size("differing") > 0)


def stream_batch_divergence(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Trades that end differently when five-minute windows are reconciled one by one than in one batch."""
    ensure_checkpoint_dir(spark)
    trades = messages.normalize(tables.trade_messages(spark, tables_dir)).withColumn("window_start", window_start("publish_ts")).checkpoint()
    snapshot = tables.trade_snapshot(spark, tables_dir)
    keys = ["window_start", "trade_id"]
    stored = trades.select(*keys).distinct().join(rc.latest_stored(snapshot), "trade_id")
    per_window = rc.tag_events(trades, "msg_id", ["window_start"]).unionByName(rc.tag_stored(stored, None, ["window_start"]))
    windows = rc.settle(per_window, keys, process_date=process_date)
    batch = rc.settle(rc.tag_events(trades, "msg_id").unionByName(rc.tag_stored(snapshot, "snap_seq")), process_date=process_date)
    return differing_trades(last_window_rows(windows), batch)


def restated_days(events: DataFrame, initial: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """End-of-day rows that come out differently once late events count on the day they belong to.

    The published states count an event on the day it was published, the restated ones on the
    day of its ``updated_at``, or on the nearest day of the period. A trade that only the
    published state holds has null trade columns. Each trade's rows are compared by the
    days they hold, and only trades with a difference are spread over the days.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    events = events.where(F.to_date("publish_ts").between(first, last))
    own_day = F.least(F.greatest(F.to_date("updated_at"), first), last)
    on_time = events.withColumn("publish_ts", own_day.cast("timestamp"))
    published, restated = (
        held_states(e, initial, first_day, last_day).groupBy("trade_id").agg(F.collect_list(F.struct("from_date", "to_date", "row")).alias(name))
        for e, name in ((events, "published"), (on_time, "restated"))
    )
    both = published.join(restated, "trade_id", "full_outer").where(~F.col("published").eqNullSafe(F.col("restated")))
    days = both.withColumn("business_date", F.explode(F.sequence(first, last)))
    for name in ("published", "restated"):
        held = F.filter(name, lambda h: F.col("business_date").between(h.from_date, h.to_date))
        days = days.withColumn(name, F.get(held, F.lit(0)).row)
        days = days.withColumn(name, F.when(F.col(name).isNotNull(), F.struct(*state_on(name, "business_date")[1:])))
    return days.where(~F.col("published").eqNullSafe(F.col("restated"))).select(
        "business_date", "trade_id", F.col("published.version").alias("published_version"), "restated.*"
    )


def restate_closed_days(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the restated closing rows, one partition per day, and return them."""
    root = root or fresh_dir(spark, "restated-days")
    rows = restated_days(tables.trade_events(spark, tables_dir), rc.latest_stored(tables.trade_snapshot(spark, tables_dir)))
    by_day = rows.withColumn("day", F.col("business_date")).hint("rebalance", F.col("day"))
    by_day.write.mode("errorifexists").partitionBy("day").parquet(root)
    return spark.read.schema(rows.schema).parquet(root).select(*rows.columns)
