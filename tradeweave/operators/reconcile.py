"""The versioning and maturity rules, as set operations over whole tables.

For one trade and process date ``d`` the rules walk the trade's events in the
order (``updated_at``, ``version``, arrival), starting from the stored row:

* an event with ``maturity_date < d`` is rejected ``INVALID_MATURITY_DATE``;
* else an event whose version is below the current version is rejected
  ``LOWER_VERSION``;
* else it replaces the current row.

Accepted versions never decrease and rejected events never change the current
row, so the walk has a closed form:

* ``prior_version`` of an event is the running maximum of the versions of the
  stored row and the earlier eligible (not matured) events;
* the final row of a trade is the eligible row with the greatest
  (``version``, origin, processing order), the stored row counting before
  events.

The final row is therefore a plain aggregation (partially aggregated before the
shuffle, so a trade holding a large share of the events never lands whole in
one task), and ``prior_version`` is a segmented prefix maximum. The prefix is
computed over time chunks of each trade: chunk maxima are aggregated, carried
forward across the chunks of the trade, and combined with a running maximum
inside each chunk. Window partitions are thus bounded by the events of one
trade in one chunk, not by the trade's whole history.

Inputs are "tagged" frames: the grouping keys, ``src`` (0 for the stored row,
1 for events), ``seq`` (arrival order of events, line order of stored rows)
and the eleven trade columns.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .prefix import AUTO, prior_max
from ..schema import (
    EXPIRED,
    INVALID_MATURITY_DATE,
    LOWER_VERSION,
    NEW,
    REPLACE,
    TRADE_COLUMNS,
    UPGRADE,
    VALID,
)

# Processing order of a trade's events after the stored row.
DEFAULT_ORDER = ("updated_at", "version", "seq")

# Width of the time chunks used to split a trade's history for prefix maxima.
DEFAULT_CHUNK_SECONDS = 60


def date_column(process_date) -> Column:
    """A process date given as text, ``date`` or a column, as a date column;
    ``None`` is today's UTC date."""
    if process_date is None:
        process_date = _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(process_date, Column):
        return process_date
    if isinstance(process_date, _dt.datetime):
        process_date = process_date.date()
    if isinstance(process_date, _dt.date):
        process_date = process_date.isoformat()
    return F.lit(process_date).cast("date")


def expiry_status(maturity: Column, process_date) -> Column:
    """``EXPIRED`` once maturity has passed the process date, else ``VALID``."""
    return F.when(maturity < date_column(process_date), F.lit(EXPIRED)).otherwise(F.lit(VALID))


def latest_stored(snapshot: DataFrame, seq: str = "snap_seq") -> DataFrame:
    """One stored row per trade: the line listed last, whatever its version.

    A ``max`` over a struct led by the line number, so the reduction is done
    partially on each input partition before the shuffle.
    """
    best = F.max(F.struct(F.col(seq).alias("seq"), *[F.col(c) for c in TRADE_COLUMNS])).alias("_best")
    return snapshot.groupBy("trade_id").agg(best).select(
        F.col("_best.seq").alias(seq),
        *[F.col("trade_id") if c == "trade_id" else F.col(f"_best.{c}").alias(c) for c in TRADE_COLUMNS],
    )


def _seq(seq) -> Column:
    if isinstance(seq, Column):
        return seq
    return F.col(seq).cast("long")


def tag_events(events: DataFrame, seq, extra: Sequence[str] = ()) -> DataFrame:
    """Events as tagged rows (``src`` = 1).

    ``seq`` is the arrival order: a column name (cast to bigint) or any
    orderable column expression, such as a (file, line) struct.
    """
    return events.select(
        *[F.col(c) for c in extra],
        F.lit(1).alias("src"),
        _seq(seq).alias("seq"),
        *[F.col(c) for c in TRADE_COLUMNS],
    )


def tag_stored(stored: DataFrame, seq, extra: Sequence[str] = (), seq_type: str = "long") -> DataFrame:
    """Stored rows as tagged rows (``src`` = 0); ``seq`` may be None."""
    seq_col = _seq(seq) if seq is not None else F.lit(None).cast(seq_type)
    return stored.select(
        *[F.col(c) for c in extra],
        F.lit(0).alias("src"),
        seq_col.alias("seq"),
        *[F.col(c) for c in TRADE_COLUMNS],
    )


def _eligible(process_date: Column) -> Column:
    return (F.col("src") == 0) | (F.col("maturity_date") >= process_date)


def settle(
    tagged: DataFrame,
    keys: Sequence[str] = ("trade_id",),
    *,
    process_date,
    order: Sequence[str] = DEFAULT_ORDER,
    scope: str = "touched",
    status_date=None,
) -> DataFrame:
    """The final current row of each key, in one aggregation.

    Stored rows (``src`` = 0) may repeat per key; the one with the greatest
    ``seq`` is the stored row (the last line listed wins), so a raw snapshot
    needs no separate de-duplication pass. The final row is the best eligible
    event by (version, processing order) when its version reaches the stored
    version, else the stored row.

    ``scope="touched"`` keeps keys that have events (a key whose events were
    all rejected re-emits its stored row); ``scope="all"`` also keeps keys that
    only have a stored row, with their status recomputed.
    ``status_date`` (default: the process date) must only refer to the keys.
    """
    if scope not in ("touched", "all"):
        raise ValueError(f"scope must be 'touched' or 'all', not {scope!r}")
    d = date_column(process_date)
    row = F.struct(*[F.col(c) for c in TRADE_COLUMNS]).alias("row")
    is_event = F.col("src") == 1
    stored = F.max(F.when(~is_event, F.struct(F.col("seq"), row))).alias("_st")
    best = F.max(
        F.when(is_event & (F.col("maturity_date") >= d), F.struct(F.col("version"), *[F.col(c) for c in order], row))
    ).alias("_ev")
    grouped = tagged.groupBy(*keys).agg(stored, best, F.max("src").alias("_touched"))
    if scope == "touched":
        grouped = grouped.where(F.col("_touched") == 1)
    take_event = F.col("_ev").isNotNull() & (
        F.col("_st").isNull() | (F.col("_ev.row.version") >= F.col("_st.row.version"))
    )
    final = F.when(take_event, F.col("_ev.row")).otherwise(F.col("_st.row"))
    grouped = grouped.select("*", final.alias("_final")).where(F.col("_final").isNotNull())
    extra = [k for k in keys if k not in TRADE_COLUMNS]
    sd = d if status_date is None else date_column(status_date)
    cols = [
        expiry_status(F.col("_final.maturity_date"), sd).alias(c)
        if c == "status"
        else F.col(f"_final.{c}").alias(c)
        for c in TRADE_COLUMNS
    ]
    return grouped.select(*[F.col(k) for k in extra], *cols)


def decide(
    tagged: DataFrame,
    keys: Sequence[str] = ("trade_id",),
    *,
    process_date,
    order: Sequence[str] = DEFAULT_ORDER,
    chunk: Sequence[Column] | None = None,
    hot_rows: int | str | None = AUTO,
) -> DataFrame:
    """Label every event row with the decision the rules take on it.

    Returns the event rows (``src`` = 1) with ``prior_version`` (version in
    force just before the event, null when none), ``seq_in_key`` (1-based
    position in processing order within its key) and ``decision``.

    Keys with at least ``hot_rows`` rows are scanned in ``chunk``s:
    expressions non-decreasing along ``order`` within a key (a prefix of the
    order, coarsened), by default one-minute buckets of ``updated_at``. Chunks
    bound the window partitions of a heavily amended trade while the carried
    maxima keep the result exact.
    """
    d = date_column(process_date)
    if chunk is None:
        chunk = [minute_bucket("updated_at")]
    labelled = prior_max(
        tagged,
        keys=keys,
        chunk=chunk,
        order=[F.col(c) for c in order],
        value=F.when(_eligible(d), F.col("version")),
        emit=F.col("src") == 1,
        out_max="prior_version",
        out_pos="seq_in_key",
        hot_rows=hot_rows,
    )
    decision = (
        F.when(F.col("maturity_date") < d, F.lit(INVALID_MATURITY_DATE))
        .when(F.col("version") < F.col("prior_version"), F.lit(LOWER_VERSION))
        .when(F.col("prior_version").isNull(), F.lit(NEW))
        .when(F.col("version") == F.col("prior_version"), F.lit(REPLACE))
        .otherwise(F.lit(UPGRADE))
    )
    return labelled.withColumn("decision", decision)


def minute_bucket(ts: str, seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Fixed-width time bucket of a timestamp column, the default chunk."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(seconds))


def positions(
    events: DataFrame,
    keys: Sequence[str] = ("trade_id",),
    order: Sequence[str] = DEFAULT_ORDER,
    chunk: Sequence[Column] | None = None,
    hot_rows: int | str | None = AUTO,
) -> DataFrame:
    """1-based processing position (``seq_in_key``) of every event within its key."""
    return prior_max(
        events,
        keys=keys,
        chunk=chunk if chunk is not None else [minute_bucket("updated_at")],
        order=[F.col(c) for c in order],
        value=F.lit(None).cast("long"),
        out_max="_unused",
        out_pos="seq_in_key",
        hot_rows=hot_rows,
    ).drop("_unused")


def rejected(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("decision").isin(INVALID_MATURITY_DATE, LOWER_VERSION))


def accepted(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("decision").isin(NEW, REPLACE, UPGRADE))


def settle_from_decisions(
    decisions: DataFrame,
    stored_tagged: DataFrame,
    keys: Sequence[str] = ("trade_id",),
    *,
    process_date,
    order: Sequence[str] = DEFAULT_ORDER,
    scope: str = "touched",
) -> DataFrame:
    """Final rows derived from an already computed decision frame.

    Rejected events are kept as non-eligible markers of a touched key, so a
    key whose events were all rejected still re-emits its stored row.
    """
    cols = [*[k for k in keys if k not in TRADE_COLUMNS], "src", "seq", *TRADE_COLUMNS]
    marked = decisions.select(
        *[k for k in keys if k not in TRADE_COLUMNS],
        "src",
        "seq",
        *[
            F.when(F.col("decision").isin(NEW, REPLACE, UPGRADE), F.col(c)).alias(c)
            if c == "maturity_date"
            else F.col(c)
            for c in TRADE_COLUMNS
        ],
    )
    # Accepted events keep their maturity (always on or after d); rejected ones
    # get a null maturity, which makes them ineligible in ``settle``.
    return settle(
        marked.select(*cols).unionByName(stored_tagged.select(*cols)),
        keys=keys,
        process_date=process_date,
        order=order,
        scope=scope,
    )
