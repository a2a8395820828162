"""Curation jobs that load the stored book into a catalog table and rewrite it there.

The table is bucketed by trade_id, so merges shuffle only the staged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import AUDIT_SCHEMA, TRADE_COLUMNS
from ..session import fresh_dir, fresh_table_name
from ..sources import sinks, tables
from . import curation

# The run that follows those already staged.
NEXT_RUN = 999999


def load_book(spark: SparkSession, tables_dir: str) -> str:
    """Load the stored book into a new bucketed catalog table; returns its name."""
    name = fresh_table_name("trade_book")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sinks.create_bucketed_table(tables.trade_book(spark, tables_dir).select(*TRADE_COLUMNS), name, fresh_dir(spark, name), buckets)
    return name


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The book table after merging the staged rows into it."""
    return curation.merge_into_book(spark, load_book(spark, tables_dir), tables.trade_staging(spark, tables_dir))


def expire_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The book table after marking matured trades as expired."""
    return curation.expire_book(spark, load_book(spark, tables_dir))


def stage_then_merge(spark: SparkSession, tables_dir: str, run_id: int = NEXT_RUN) -> DataFrame:
    """The book table after one more run: its trades staged, merged, and its rejections logged."""
    staging, audit = fresh_table_name("trade_staging"), fresh_table_name("rejected_trades")
    sinks.append_table(tables.trade_staging(spark, tables_dir), staging, fresh_dir(spark, staging), ["run_id"])
    log = spark.createDataFrame([], AUDIT_SCHEMA).select("*", F.lit(None).cast("long").alias("run_id"), F.lit(None).cast("date").alias("rejected_date"))
    sinks.append_table(log, audit, fresh_dir(spark, audit), ["rejected_date"])
    events, snapshot = tables.trade_events(spark, tables_dir), tables.trade_snapshot(spark, tables_dir)
    return curation.stage_then_merge(spark, events, snapshot, staging, load_book(spark, tables_dir), audit, run_id)
