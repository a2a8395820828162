"""The curated book stored in parts, with a feed of its changes.

The trades are split into parts by a hash of ``trade_id``. Merging runs writes only the
parts in which a row changed, next to the feed of these changes. One pointer file then
makes both visible: it lists where each part lies, so a reader sees the book from
before or after a merge, never a mix. Nothing is overwritten. One merge may run at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import merge
from ..schema import TRADE_COLUMNS, TRADE_SCHEMA
from . import sinks

# About 100 MB of trades in a part; a small book still has several parts.
PART_ROWS = 1_000_000
MIN_PARTS = 16

CHANGE_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("change", T.StringType()), T.StructField("old_version", T.LongType())]
    + TRADE_SCHEMA.fields
)


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("trade_id"), F.lit(parts)).cast("int")


def _write_parts(rows: DataFrame, folder: str, parts: int) -> None:
    by_part = rows.select(*TRADE_COLUMNS, _part(parts).alias("part")).hint("rebalance", F.col("part"))
    by_part.write.mode("errorifexists").partitionBy("part").parquet(folder)


def _state(spark: SparkSession, folder: str) -> dict:
    return json.loads(sinks.current_version(spark, folder))


def _read_parts(spark: SparkSession, state: dict, parts) -> DataFrame:
    """The rows of the given parts; a part that no trade falls into has no folder."""
    folders = [f"{state['where'][str(p)]}/part={p}" for p in sorted(parts) if str(p) in state["where"]]
    return spark.read.schema(TRADE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], TRADE_SCHEMA)


def create(book: DataFrame, folder: str, parts: int | None = None) -> None:
    """Store ``book`` (unique on trade_id) in a new ``folder``.

    By default the number of parts follows from the number of trades.
    """
    spark = book.sparkSession
    parts = parts or max(MIN_PARTS, -(-book.count() // PART_ROWS))
    target = f"{folder.rstrip('/')}/v-{uuid.uuid4().hex[:12]}/book"
    _write_parts(book, target, parts)
    filled = spark.read.parquet(target).select("part").distinct().collect() if book.take(1) else []
    sinks.point_to(spark, folder, json.dumps({"parts": parts, "where": {str(r.part): target for r in filled}, "runs": [], "feeds": []}))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The whole book as of the last merge."""
    state = _state(spark, folder)
    return _read_parts(spark, state, range(state["parts"]))


def read_changes(spark: SparkSession, folder: str, after_run: int | None = None) -> DataFrame:
    """The feed: one row for each trade that a run inserted or changed, all runs or those after one."""
    feeds = _state(spark, folder)["feeds"]
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(*feeds) if feeds else spark.createDataFrame([], CHANGE_SCHEMA)
    return changes if after_run is None else changes.where(F.col("run_id") > after_run)


def merge_runs(spark: SparkSession, folder: str, staging: DataFrame) -> list[int]:
    """Merge the staged runs that the book doesn't hold yet, in ascending ``run_id`` order.

    Returns the numbers of the parts that were rewritten. Runs merged earlier are passed
    over, so submitting one again changes neither book nor feed.
    """
    state = _state(spark, folder)
    parts = state["parts"]
    new = staging.where(~F.col("run_id").isin(state["runs"])) if state["runs"] else staging
    # Both lists are bounded: by the number of runs and by the number of parts.
    seen = new.agg(F.collect_set("run_id").alias("runs"), F.collect_set(_part(parts)).alias("parts")).first()
    if not seen.runs:
        return []
    version = f"{folder.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    feed = merge.changes_by_run(_read_parts(spark, state, seen.parts), new)
    feed.write.mode("errorifexists").parquet(f"{version}/changes")
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{version}/changes")

    touched = sorted(r.part for r in changes.select(_part(parts).alias("part")).distinct().collect())
    if touched:
        last = F.max(F.struct("run_id", F.struct(*TRADE_COLUMNS).alias("row"))).alias("last")
        changed = changes.groupBy("trade_id").agg(last).select("last.row.*")
        kept = _read_parts(spark, state, touched).join(changed, "trade_id", "left_anti")
        _write_parts(kept.unionByName(changed), f"{version}/book", parts)
        state["feeds"].append(f"{version}/changes")
    state["where"].update({str(p): f"{version}/book" for p in touched})
    state["runs"] = sorted({*state["runs"], *seen.runs})
    sinks.point_to(spark, folder, json.dumps(state))
    return touched
