"""Reports over the event feed and the run's decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile, reconcile as rc, sketches
from ..operators.bi import timeline
from ..operators.prefix import hot_keys, next_value
from ..schema import ACCEPTED, INVALID_MATURITY_DATE, LOWER_VERSION, TRADE_COLUMNS
from ..sources import tables
from . import PROCESS_DATE
from . import books as books_sql
from . import reconcile as reconcile_sql
from .reconcile import decisions, reconcile_all_trades, rejection_audit, tagged_inputs


def dedupe_redelivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event once: broker redeliveries removed."""
    return profile.dedupe_redelivered(tables.trade_events(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events received more than once and their copy counts."""
    return profile.redeliveries(tables.trade_events(spark, tables_dir))


def out_of_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that arrived after a newer update of the same trade."""
    return profile.out_of_order(tables.trade_events(spark, tables_dir))


def tie_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events tied on trade, update time and version; arrival order decides."""
    return profile.tie_groups(tables.trade_events(spark, tables_dir))


def counterparty_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparty names that differ only in case or surrounding white space."""
    return profile.counterparty_variants(tables.trade_events(spark, tables_dir))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events published more than a window length after their update time."""
    return profile.late_events(tables.trade_events(spark, tables_dir))


def hot_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most amended trades."""
    return profile.hot_trades(tables.trade_events(spark, tables_dir))


def daily_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily event volume by instrument, redeliveries separated out."""
    return profile.daily_volume(tables.trade_events(spark, tables_dir))


def group_by_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade's events gathered into one record in processing order."""
    return profile.group_by_trade(tables.trade_events(spark, tables_dir))


def approx_heavy_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades holding at least one percent of all event rows, from one sketch pass."""
    return sketches.heavy_hitters(tables.trade_events(spark, tables_dir).select("trade_id"), "trade_id")


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of event prices per instrument."""
    return sketches.price_quantiles(tables.trade_events(spark, tables_dir))


def rejection_summary(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """The run's rejections counted by reason and portfolio."""
    rej = rc.rejected(decisions(spark, tables_dir, process_date))
    return rej.groupBy(F.col("decision").alias("reason"), "portfolio").agg(
        F.count(F.lit(1)).alias("n_rejected"),
        F.countDistinct("trade_id").alias("n_trades"),
        F.countDistinct("seq").alias("n_events"),
    )


def trade_activity_summary(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Per trade: events, accepted and rejected counts, time span and final version.

    The final version is the largest version among the stored row and the
    eligible events, which every event's prior version and every accepted
    version together cover; no second pass is needed.
    """
    dec = decisions(spark, tables_dir, process_date)
    def is_(*labels):
        return F.col("decision").isin(*labels)

    g = dec.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(is_(*ACCEPTED), 1)).alias("n_accepted"),
        F.count(F.when(is_(LOWER_VERSION), 1)).alias("n_lower_version"),
        F.count(F.when(is_(INVALID_MATURITY_DATE), 1)).alias("n_invalid_maturity"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.max(F.when(is_(*ACCEPTED), F.col("version"))).alias("_acc"),
        F.max("prior_version").alias("_prior"),
    )
    return g.select(
        "trade_id", "n_events", "n_accepted", "n_lower_version", "n_invalid_maturity",
        "first_updated_at", "last_updated_at", F.greatest("_acc", "_prior").alias("final_version"),
    )


def trade_version_history(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Validity intervals of every accepted version of each trade."""
    # Hot trades are counted once and used by both ordered scans.
    hot = hot_keys(tables.trade_events(spark, tables_dir), ["trade_id"])
    acc = decisions(spark, tables_dir, process_date, hot_rows=hot).where(F.col("decision").isin(*ACCEPTED))
    acc = acc.dropDuplicates(["seq"])
    order = [F.col("updated_at"), F.col("version"), F.col("seq")]
    hist = next_value(
        acc,
        keys=["trade_id"],
        chunk=[rc.minute_bucket("updated_at")],
        order=order,
        value=F.col("updated_at"),
        out="valid_to",
        hot_rows=hot,
    )
    return hist.select(
        F.col("seq").alias("ingest_seq"), "trade_id", "version", "price",
        F.col("updated_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


def exposure_timeline(
    spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE, first: str = "2026-03-02", last: str = "2026-03-09"
) -> DataFrame:
    """Live gross notional per portfolio at every full hour of the week, as trades arrive, change and mature."""
    tagged = tagged_inputs(spark, tables_dir)
    accepted = rc.accepted(rc.decide(tagged, process_date=process_date))
    columns = ["src", "seq", *TRADE_COLUMNS]
    versions = accepted.select(*columns).unionByName(tagged.where("src = 0").select(*columns))
    # The stored row comes before every event of its trade, whatever its own time.
    versions = versions.withColumn("valid_from", F.when(F.col("src") == 1, F.col("updated_at")))
    order = [F.col(c) for c in ("src", "valid_from", "version", "seq")]
    chunk = [F.col("src"), F.coalesce(rc.minute_bucket("valid_from"), F.lit(0))]
    return timeline(next_value(versions, ["trade_id"], chunk, order, F.col("valid_from"), out="valid_to"), first, last)


def expired_trades_report(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Trades expired after the run, with days since maturity."""
    final = reconcile_all_trades(spark, tables_dir, process_date).where(F.col("status") == "EXPIRED")
    return final.select(
        "trade_id", "portfolio", "counterparty", "version", "maturity_date",
        F.datediff(rc.date_column(process_date), F.col("maturity_date")).cast("int").alias("days_past"),
    )


__all__ = ["rejection_audit"]


# SQL statements of the results (DuckDB dialect) over views named after the tables.
DEDUPE_REDELIVERED_SQL = """
SELECT DISTINCT ingest_seq, trade_id, portfolio, counterparty, instrument, quantity, price, version, trade_date,
       maturity_date, updated_at, status, publish_ts FROM trade_events
"""

REDELIVERY_REPORT_SQL = """
SELECT ingest_seq, any_value(trade_id) AS trade_id, count(*) AS n_copies FROM trade_events
GROUP BY ingest_seq HAVING count(*) > 1
"""

OUT_OF_ORDER_SQL = """
SELECT ingest_seq, trade_id, version, updated_at, max_prior_updated_at FROM (
  SELECT *, max(updated_at) OVER (PARTITION BY trade_id ORDER BY ingest_seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_updated_at
  FROM (SELECT DISTINCT ingest_seq, trade_id, version, updated_at FROM trade_events))
WHERE updated_at < max_prior_updated_at
"""

TIE_GROUPS_SQL = """
SELECT trade_id, updated_at, version, count(DISTINCT ingest_seq) AS n_events, count(DISTINCT price) AS n_prices,
       max(ingest_seq) AS winner_ingest_seq
FROM trade_events GROUP BY trade_id, updated_at, version HAVING count(DISTINCT ingest_seq) >= 2
"""

LATE_EVENTS_SQL = """
SELECT DISTINCT ingest_seq, trade_id, updated_at, publish_ts,
       CAST(floor((epoch_us(publish_ts) - epoch_us(updated_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM trade_events WHERE epoch_us(publish_ts) - epoch_us(updated_at) > 300000000
"""

HOT_TRADES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, trade_id) AS INT) AS rank, trade_id, n_events, n_versions
FROM (SELECT trade_id, count(*) AS n_events, count(DISTINCT version) AS n_versions FROM trade_events GROUP BY trade_id)
QUALIFY rank <= 20
"""

DAILY_EVENT_VOLUME_SQL = """
SELECT CAST(updated_at AS DATE) AS event_date, instrument, count(*) AS n_rows, count(DISTINCT ingest_seq) AS n_events,
       count(DISTINCT trade_id) AS n_trades, max(version) AS max_version
FROM trade_events GROUP BY 1, 2
"""

GROUP_BY_TRADE_SQL = """
SELECT trade_id, count(*) AS n_events, list(version ORDER BY updated_at, version, ingest_seq) AS versions,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM trade_events GROUP BY trade_id
"""

REJECTION_SUMMARY_SQL = reconcile_sql.LABELLED_SQL + """
SELECT decision AS reason, portfolio, count(*) AS n_rejected, count(DISTINCT trade_id) AS n_trades,
       count(DISTINCT seq) AS n_events
FROM decided WHERE decision IN ('INVALID_MATURITY_DATE', 'LOWER_VERSION') GROUP BY 1, 2
"""

TRADE_ACTIVITY_SQL = reconcile_sql.LABELLED_SQL + """,
final AS (""" + reconcile_sql.RECONCILE_TOUCHED_SQL + """)
SELECT d.trade_id, count(*) AS n_events,
       count(*) FILTER (WHERE decision IN ('NEW', 'REPLACE', 'UPGRADE')) AS n_accepted,
       count(*) FILTER (WHERE decision = 'LOWER_VERSION') AS n_lower_version,
       count(*) FILTER (WHERE decision = 'INVALID_MATURITY_DATE') AS n_invalid_maturity,
       min(d.updated_at) AS first_updated_at, max(d.updated_at) AS last_updated_at, any_value(f.version) AS final_version
FROM decided d LEFT JOIN final f ON d.trade_id = f.trade_id GROUP BY d.trade_id
"""

TRADE_VERSION_HISTORY_SQL = reconcile_sql.LABELLED_SQL + """
SELECT ingest_seq, trade_id, version, price, valid_from,
       lead(valid_from) OVER (PARTITION BY trade_id ORDER BY valid_from, version, ingest_seq) AS valid_to,
       lead(valid_from) OVER (PARTITION BY trade_id ORDER BY valid_from, version, ingest_seq) IS NULL AS is_current
FROM (SELECT DISTINCT seq AS ingest_seq, trade_id, version, price, updated_at AS valid_from FROM decided
      WHERE decision IN ('NEW', 'REPLACE', 'UPGRADE'))
"""

EXPIRED_TRADES_SQL = """
SELECT trade_id, portfolio, counterparty, version, maturity_date,
       CAST(DATE '2026-03-09' - maturity_date AS INT) AS days_past
FROM (""" + reconcile_sql.RECONCILE_ALL_SQL + """) WHERE status = 'EXPIRED'
"""

APPROX_PRICE_QUANTILES_EXACT_SQL = """
SELECT instrument, count(*) AS n FROM trade_events GROUP BY instrument
"""


def version_jumps(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Accepted upgrades that skip versions: the version rose by more than one.

    A skipped version usually means an amendment was lost upstream, so these
    events are worth chasing with the sender.
    """
    dec = decisions(spark, tables_dir, process_date).where(
        (F.col("decision") == "UPGRADE") & (F.col("version") - F.col("prior_version") > 1)
    )
    return dec.select(
        F.col("seq").alias("ingest_seq"), "trade_id", "prior_version", "version",
        (F.col("version") - F.col("prior_version") - 1).alias("missing_versions"),
    )


def stale_stored_status(spark: SparkSession, tables_dir: str, process_date=PROCESS_DATE) -> DataFrame:
    """Stored trades whose exported status disagrees with the status their maturity implies.

    The rules recompute a stored trade's status on every run, so a disagreement
    shows what the next run will change, or a sender that stopped expiring trades.
    """
    stored = rc.latest_stored(tables.trade_snapshot(spark, tables_dir))
    implied = rc.expiry_status(F.col("maturity_date"), process_date)
    return stored.where(~F.col("status").eqNullSafe(implied)).select(
        "trade_id", "maturity_date", F.col("status").alias("stored_status"), implied.alias("implied_status")
    )


def staging_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staging run: rows, distinct trades and the extra copies a retried append left."""
    g = tables.trade_staging(spark, tables_dir).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("trade_id").alias("n_trades")
    )
    return g.select("run_id", "n_rows", "n_trades", (F.col("n_rows") - F.col("n_trades")).alias("n_repeated"))


VERSION_JUMPS_SQL = reconcile_sql.LABELLED_SQL + """
SELECT seq AS ingest_seq, trade_id, prior_version, version, version - prior_version - 1 AS missing_versions
FROM decided WHERE decision = 'UPGRADE' AND version - prior_version > 1
"""

STALE_STORED_STATUS_SQL = """
SELECT trade_id, maturity_date, status AS stored_status,
       CASE WHEN maturity_date < DATE '2026-03-09' THEN 'EXPIRED' ELSE 'VALID' END AS implied_status
FROM (""" + books_sql.LATEST_STORED_SQL + """)
WHERE status IS DISTINCT FROM (CASE WHEN maturity_date < DATE '2026-03-09' THEN 'EXPIRED' ELSE 'VALID' END)
"""

STAGING_RETRIES_SQL = """
SELECT run_id, count(*) AS n_rows, count(DISTINCT trade_id) AS n_trades, count(*) - count(DISTINCT trade_id) AS n_repeated
FROM trade_staging GROUP BY run_id
"""

# Looks up every trade's row at every hour, one by one.
EXPOSURE_TIMELINE_SQL = f"""
WITH accepted AS (
  SELECT e.*, d.seq_in_trade FROM ({reconcile_sql.DECISIONS_SQL}) d
  JOIN (SELECT DISTINCT * FROM trade_events) e USING (ingest_seq) WHERE d.decision IN ('NEW', 'REPLACE', 'UPGRADE')
), hours AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-09 00:00:00+00', INTERVAL 1 HOUR)) AS as_of
), amended AS (
  SELECT as_of, accepted.trade_id, arg_max(accepted, seq_in_trade) AS r FROM hours JOIN accepted ON updated_at <= as_of GROUP BY ALL
), stored AS (
  SELECT trade_id, arg_max(trade_snapshot, snap_seq) AS r FROM trade_snapshot GROUP BY 1
), current_rows AS (
  SELECT as_of, r.portfolio AS portfolio, r.quantity AS quantity, r.price AS price, r.maturity_date AS maturity_date FROM amended
  UNION ALL
  SELECT as_of, r.portfolio, r.quantity, r.price, r.maturity_date FROM hours, stored
  WHERE NOT EXISTS (SELECT 1 FROM amended a WHERE a.as_of = hours.as_of AND a.trade_id = stored.trade_id)
)
SELECT as_of, portfolio, count(*) AS n_trades,
       CAST(sum(CAST(abs(CAST(quantity AS DOUBLE) * price) AS DECIMAL(38, 6))) AS DOUBLE) AS gross_notional
FROM current_rows WHERE maturity_date >= CAST(as_of AS DATE) GROUP BY 1, 2
"""
