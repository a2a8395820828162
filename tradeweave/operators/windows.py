"""Reconciling a sequence of publish-time windows against an evolving curated book.

Window after window, each window's events are reconciled against the book row
of their trade (no stored row when its version or maturity is null) and the
final rows are merged into the book with the version guard. The sequence has a
closed form, so any number of consecutive windows is reconciled in one pass:

* book row usable (version and maturity known) or absent: one reconciliation
  over all the windows' events in (window, updated_at, version, arrival)
  order, seeded by the book row; the guard always passes;
* book version null: every window starts from nothing and the guard always
  fails, so the book row stays;
* book version known, maturity null: windows start from nothing until the
  first window whose own final version reaches the book version; that window
  is merged, and from then on one reconciliation runs over the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import TRADE_COLUMNS
from . import merge as mg
from . import reconcile as rc
from .prefix import AUTO, hot_keys

ORDER = ("window_start", "updated_at", "version", "seq")


def reconcile_windows(events: DataFrame, book: DataFrame, process_date, seq: str | Column = "ingest_seq", hot=AUTO):
    """Decisions and merged book for consecutive windows.

    ``events`` holds ``window_start``, ``seq`` (arrival order, a column's name or any
    orderable expression) and the trade columns; ``book``
    the 11 trade columns. Returns ``(decisions, new_book)``; decisions carry
    ``window_start``. ``hot`` is passed to the rules as ``hot_rows``; by
    default the hot trades are counted once on ``events``.
    """
    if hot == AUTO:
        hot = hot_keys(events.select("trade_id"), ["trade_id"])
    b = book.select(
        "trade_id",
        F.col("version").alias("_bv"),
        (F.col("version").isNotNull() & F.col("maturity_date").isNotNull()).alias("_usable"),
    )
    ev = events.join(b, "trade_id", "left")
    kind = F.when(F.col("_bv").isNull() & F.col("_usable").isNull(), "A").when(F.col("_usable"), "A").when(
        F.col("_bv").isNull(), "B"
    ).otherwise("C")
    ev = ev.withColumn("_kind", kind)
    tagged = rc.tag_events(ev, seq, extra=["window_start", "_kind", "_bv"])

    # Usable or absent book rows: one pass seeded by the book row.
    touched = events.select("trade_id").distinct()
    seeds = rc.tag_stored(
        book.where(F.col("version").isNotNull() & F.col("maturity_date").isNotNull()).join(
            touched, "trade_id", "left_semi"
        ),
        None,
        extra=[],
        seq_type=tagged.schema["seq"].dataType.simpleString(),
    ).select(F.lit(None).cast("timestamp").alias("window_start"), F.lit("A").alias("_kind"),
             F.lit(None).cast("long").alias("_bv"), "*")
    a = tagged.where(F.col("_kind") == "A").unionByName(seeds)
    chunk = [F.col("window_start")]
    dec_a = rc.decide(a, process_date=process_date, order=ORDER, chunk=chunk, hot_rows=hot)
    fin_a = rc.settle(a, process_date=process_date, order=ORDER, scope="touched")

    # Unknown book version: every window from nothing, the book row stays.
    per_window = ["window_start", "trade_id"]
    b_rows = tagged.where(F.col("_kind") == "B")
    # Per-window groups are bounded by the window length: no hot-key split.
    dec_b = rc.decide(b_rows, keys=per_window, process_date=process_date, hot_rows=None)

    # Known version, unknown maturity: from nothing until a window reaches it.
    c_rows = tagged.where(F.col("_kind") == "C")
    per_w = rc.settle(c_rows.drop("_bv"), keys=per_window, process_date=process_date).join(
        b.select("trade_id", "_bv"), "trade_id"
    )
    start = per_w.where(F.col("version") >= F.col("_bv")).groupBy("trade_id").agg(
        F.min("window_start").alias("_start")
    )
    c_marked = c_rows.join(start, "trade_id", "left")
    before = c_marked.where(F.col("_start").isNull() | (F.col("window_start") < F.col("_start"))).drop("_start")
    after = c_marked.where(F.col("window_start") >= F.col("_start")).drop("_start")
    dec_c1 = rc.decide(before, keys=per_window, process_date=process_date, hot_rows=None)
    dec_c2 = rc.decide(after, process_date=process_date, order=ORDER, chunk=chunk, hot_rows=hot)
    fin_c = rc.settle(after, process_date=process_date, order=ORDER, scope="touched")

    cols = ["window_start", "seq", "prior_version", "decision", *TRADE_COLUMNS]
    decisions = (
        dec_a.select(*cols)
        .unionByName(dec_b.select(*cols))
        .unionByName(dec_c1.select(*cols))
        .unionByName(dec_c2.select(*cols))
    )
    finals = fin_a.select(*TRADE_COLUMNS).unionByName(fin_c.select(*TRADE_COLUMNS))
    return decisions, mg.merge(book.select(*TRADE_COLUMNS), finals)
