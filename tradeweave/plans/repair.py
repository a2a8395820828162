"""What becomes of records that a run turned away: repair of quarantined lines, follow-up of rejections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encode import JSON_OPTIONS
from ..operators import audit, reconcile as rc
from ..operators.prefix import AUTO, prior_max
from ..schema import ACCEPTED, TRADE_COLUMNS
from ..session import ensure_checkpoint_dir, fresh_dir, fresh_table_name
from ..sources import landing, sinks, tables
from . import PROCESS_DATE, RUN_TIMESTAMP
from .outputs import audit_with_date, run_batch

# Arrival numbers in one chunk of a hot trade's scan.
ARRIVAL_CHUNK = 1_000_000


def replay(
    quarantined: DataFrame,
    book: DataFrame,
    process_date=None,
    run_ts=None,
    *,
    valid_folder: str | None = None,
    rejected_table: str | None = None,
    quarantine_table: str | None = None,
    kept: DataFrame | None = None,
) -> DataFrame:
    """Mend quarantined event lines by rule and apply the rules to them, starting from ``book``.

    ``quarantined`` holds file_name, line_no, line and reason, ``book`` one row for each
    trade. One row comes back per line: its old reason and its outcome, which is ACCEPTED, the
    reason for its rejection, or UNREPAIRED with null trade columns. Named outputs are
    written: the trades touched as a folder of JSON lines, the rejections appended to the audit
    table, and the lines still unrepaired, with those in ``kept``, as the new contents of the
    quarantine table.
    """
    spark = quarantined.sparkSession
    ensure_checkpoint_dir(spark)
    day = rc.date_column(process_date)
    # Checkpointed, so the quarantine table can be replaced by what is left of it.
    tried = landing.repaired(quarantined).checkpoint()
    unrepaired = tried.where(F.col("reason").isNotNull())
    fixed = tried.where(F.col("reason").isNull())

    events = rc.tag_events(fixed, F.struct("file_name", "line_no"), extra=["quarantined_for"])
    touched = book.join(fixed.select("trade_id").distinct(), "trade_id", "left_semi")
    seeds = rc.tag_stored(
        touched.withColumn("quarantined_for", F.lit(None).cast("string")), None, ["quarantined_for"], events.schema["seq"].dataType.simpleString()
    )
    decisions = rc.decide(events.unionByName(seeds), process_date=day).checkpoint()

    if valid_folder:
        sinks.publish_jsonl(rc.settle_from_decisions(decisions, seeds, process_date=day), valid_folder)
    if rejected_table:
        rows = audit_with_date(audit.audit_rows(rc.rejected(decisions), run_ts))
        sinks.append_table(rows, rejected_table, fresh_dir(spark, rejected_table), partition_by=["rejected_date"])
    if quarantine_table:
        left = unrepaired.select("file_name", "line_no", "line", F.col("quarantined_for").alias("reason"))
        left = left if kept is None else left.unionByName(kept)
        sinks.replace_table(left, quarantine_table, fresh_dir(spark, quarantine_table))

    outcome = F.when(F.col("decision").isin(*ACCEPTED), F.lit("ACCEPTED")).otherwise(F.col("decision"))
    replayed = decisions.select("seq.*", F.col("quarantined_for").alias("reason"), outcome.alias("outcome"), "trade_id", "version", "updated_at")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("trade_id", "string"), ("version", "long"), ("updated_at", "timestamp"))]
    return replayed.unionByName(
        unrepaired.select("file_name", "line_no", F.col("quarantined_for").alias("reason"), F.lit("UNREPAIRED").alias("outcome"), *nothing)
    )


def repair_and_replay(spark: SparkSession, tables_dir: str, root: str | None = None, process_date=PROCESS_DATE, run_ts=RUN_TIMESTAMP) -> DataFrame:
    """Run the landed lines as a batch, then account for every event line it put into quarantine."""
    root = root or fresh_dir(spark, "repair")
    rejected, quarantine = fresh_table_name("rejected_trades"), fresh_table_name("quarantined_lines")
    lines = tables.landing_lines(spark, tables_dir)
    events, stored = (lines.where(F.col("file_name").startswith(p)) for p in (landing.EVENTS_PREFIX, landing.SNAPSHOT_PREFIX))
    book = run_batch(spark, events, stored, process_date, run_ts, rejected_table=rejected, quarantine_table=quarantine, scope="all")
    bad, is_event = spark.table(quarantine), F.col("file_name").startswith(landing.EVENTS_PREFIX)
    outputs = {"valid_folder": f"{root}/valid", "rejected_table": rejected, "quarantine_table": quarantine}
    return replay(bad.where(is_event), book, process_date, run_ts, kept=bad.where(~is_event), **outputs)


def follow_up(decisions: DataFrame, hot_rows=AUTO) -> DataFrame:
    """Each rejected event with the next accepted event of its trade to arrive, if any.

    ``decisions`` are decided events with ``publish_ts``. Scanned from the last arrival to the
    first, the next accepted event is a running maximum of the negated arrival number.
    """
    back = -F.col("seq")
    accepted = F.when(F.col("decision").isin(*ACCEPTED), F.struct(back.alias("back"), "version", "publish_ts"))
    found = prior_max(
        decisions, ["trade_id"], [F.floor(back / ARRIVAL_CHUNK)], [back], accepted, out_max="next", out_pos="_nth", hot_rows=hot_rows
    )
    wait = F.unix_micros("next.publish_ts") - F.unix_micros("publish_ts")
    return rc.rejected(found).dropDuplicates(["seq"]).select(
        F.col("seq").alias("ingest_seq"),
        "trade_id",
        "version",
        F.col("decision").alias("reason"),
        (-F.col("next.back")).alias("followed_by"),
        F.col("next.version").alias("followed_version"),
        F.floor(wait / 1_000_000).alias("wait_seconds"),
    )


def rejection_follow_up(
    spark: SparkSession, tables_dir: str, target: str | None = None, process_date=PROCESS_DATE, run_ts=RUN_TIMESTAMP
) -> DataFrame:
    """Publish every rejection once, keyed by trade, and report which ones an accepted event followed."""
    ensure_checkpoint_dir(spark)
    events = rc.tag_events(tables.trade_events(spark, tables_dir), "ingest_seq", extra=["publish_ts"])
    stored = rc.latest_stored(tables.trade_snapshot(spark, tables_dir)).withColumn("publish_ts", F.lit(None).cast("timestamp"))
    tagged = events.unionByName(rc.tag_stored(stored, "snap_seq", extra=["publish_ts"]))
    decisions = rc.decide(tagged, process_date=process_date).checkpoint()
    rejections = audit.audit_rows(rc.rejected(decisions).dropDuplicates(["seq"]), run_ts)
    value = F.to_json(F.struct(*rejections.columns), JSON_OPTIONS)
    sinks.publish_keyed(rejections.select(F.col("trade_id").alias("key"), value.alias("value")), target or fresh_dir(spark, "rejected-trades"))
    return follow_up(decisions)
