"""The version-guarded upsert of staged trades into the curated book.

For a trade in both book and source the book row becomes the source row
(source nulls overwrite) when both versions are non-null and the source version
is at least the book version; otherwise it stays. Source trades missing from
the book are inserted; book trades without source stay; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import TRADE_COLUMNS


def latest_staged(staging: DataFrame) -> DataFrame:
    """The staged row a merge uses per trade: greatest version (null lowest),
    then latest ``loaded_at``, then greatest ``run_id``.

    The rows are dealt out by trade first. A struct ``max`` sorts its input, and so it
    sorts one of many parts at a time, not all that a task has read.
    """
    row = F.struct(*[F.col(c) for c in TRADE_COLUMNS]).alias("row")
    best = F.max(F.struct("version", "loaded_at", "run_id", row)).alias("_best")
    # The grouping key itself is kept (not its copy inside the struct), so the
    # result stays hash-partitioned by trade_id for the merge join.
    return staging.repartition("trade_id").groupBy("trade_id").agg(best).select(
        F.col("_best.run_id").alias("run_id"),
        F.col("_best.loaded_at").alias("loaded_at"),
        *[F.col("trade_id") if c == "trade_id" else F.col(f"_best.row.{c}").alias(c) for c in TRADE_COLUMNS],
    )


def _joined(book: DataFrame, source: DataFrame) -> DataFrame:
    """Full outer join on trade_id with each side's row as a struct (``t``, ``s``).

    The key columns keep their identity through the join, so a book bucketed
    or already partitioned by trade_id is joined without being shuffled.
    """
    b, src = book.alias("_book"), source.alias("_src")
    j = b.join(src, F.col("_book.trade_id") == F.col("_src.trade_id"), "full_outer")
    has_t = F.col("_book.trade_id").isNotNull()
    has_s = F.col("_src.trade_id").isNotNull()
    return j.select(
        F.coalesce(F.col("_book.trade_id"), F.col("_src.trade_id")).alias("_k"),
        F.when(has_t, F.struct(*[F.col(f"_book.{c}").alias(c) for c in TRADE_COLUMNS])).alias("t"),
        F.when(has_s, F.struct(*[F.col(f"_src.{c}").alias(c) for c in TRADE_COLUMNS])).alias("s"),
    )


def _guard() -> F.Column:
    return (
        F.col("s.version").isNotNull()
        & F.col("t.version").isNotNull()
        & (F.col("s.version") >= F.col("t.version"))
    )


def merge(book: DataFrame, source: DataFrame) -> DataFrame:
    """The book after upserting ``source`` (unique on trade_id)."""
    j = _joined(book, source)
    take_source = F.col("t").isNull() | (F.col("s").isNotNull() & _guard())
    chosen = F.when(take_source, F.col("s")).otherwise(F.col("t"))
    return j.select(chosen.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in TRADE_COLUMNS])


def change_log(book: DataFrame, source: DataFrame) -> DataFrame:
    """What the merge does to each trade: INSERT, UPDATE, SKIP or KEEP."""
    j = _joined(book, source)
    action = (
        F.when(F.col("t").isNull(), F.lit("INSERT"))
        .when(F.col("s").isNull(), F.lit("KEEP"))
        .when(_guard(), F.lit("UPDATE"))
        .otherwise(F.lit("SKIP"))
    )
    return j.select(F.col("_k").alias("trade_id"), action.alias("action"), F.col("t.version").alias("old_version"),
                    F.col("s.version").alias("_sv")).select(
        "trade_id",
        "action",
        "old_version",
        F.when(F.col("action").isin("INSERT", "UPDATE"), F.col("_sv")).otherwise(F.col("old_version")).alias(
            "new_version"
        ),
    )


def merge_runs_in_order(book: DataFrame, staging: DataFrame) -> DataFrame:
    """The book after merging each staging run in ascending ``run_id`` order.

    Sequential merges have a closed form per trade. The first row (the book
    row, else the trade's earliest staged row) is current; if its version is
    null nothing can replace it. Otherwise every later row with a non-null
    version at least the current one replaces it, so the final row is the one
    with the greatest (version, run order) among the first row and the later
    rows with a version. One aggregation replaces one merge per run.
    """
    row = F.struct(*[F.col(c) for c in TRADE_COLUMNS])
    # Repeats of a (run_id, trade_id) row are identical, so they cannot change a
    # min or max and need no separate de-duplication shuffle.
    staged = staging.select(
        "trade_id", F.lit(1).alias("src"), F.col("run_id").cast("long").alias("ord"), row.alias("row")
    )
    base = book.select("trade_id", F.lit(0).alias("src"), F.lit(None).cast("long").alias("ord"), row.alias("row"))
    rows = base.unionByName(staged)
    g = rows.groupBy("trade_id").agg(
        F.min(F.struct("src", "ord", "row")).alias("_first"),
        F.max(F.when(F.col("row.version").isNotNull(), F.struct(F.col("row.version").alias("v"), "src", "ord", "row")))
        .alias("_best"),
    )
    final = F.when(F.col("_first.row.version").isNull(), F.col("_first.row")).otherwise(
        F.when(F.col("_best.v") >= F.col("_first.row.version"), F.col("_best.row")).otherwise(F.col("_first.row"))
    )
    return g.select(final.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in TRADE_COLUMNS])


def changes_by_run(book: DataFrame, staging: DataFrame) -> DataFrame:
    """What merging each staging run in ascending ``run_id`` order changes in the book.

    One row per (run, trade) whose book row the run inserts or alters (null equals only
    null): run_id, change (INSERT or UPDATE), old_version and the trade's new columns.
    A row takes the place of the current one if its version reaches the greatest so
    far, and nothing replaces a first row without a version. Repeats of a staged row are
    reduced before the shuffle, so a trade has at most one row per run.
    """
    row = F.struct(*TRADE_COLUMNS)
    staged = staging.groupBy("run_id", "trade_id").agg(F.max(row).alias("row"))
    base = book.select(F.lit(None).cast("long").alias("run_id"), "trade_id", row.alias("row"))
    in_turn = Window.partitionBy("trade_id").orderBy(F.col("run_id").asc_nulls_first())
    earlier = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    ranked = base.unionByName(staged).select(
        "*",
        F.row_number().over(in_turn).alias("_nth"),
        F.first("row.version").over(in_turn).alias("_first"),
        F.max("row.version").over(earlier).alias("_current"),
    )
    current = ranked.where((F.col("_nth") == 1) | (F.col("_first").isNotNull() & (F.col("row.version") >= F.col("_current"))))
    compared = current.select("run_id", "row", F.lag("row").over(in_turn).alias("_old"))
    return compared.where(F.col("run_id").isNotNull() & ~F.col("row").eqNullSafe(F.col("_old"))).select(
        "run_id",
        F.when(F.col("_old").isNull(), F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("change"),
        F.col("_old.version").alias("old_version"),
        "row.*",
    )


def merge_without(book: DataFrame, staging: DataFrame, faulty: Column) -> DataFrame:
    """The book as if the ``faulty`` staging rows had never been merged.

    The other runs are merged in order onto the original book, so a row that lost
    only to a faulty one can now win. ``changed`` tells whether a trade's row differs from
    that of merging all runs (null equals only null). A trade known only from faulty rows is absent.
    """
    rebuilt = merge_runs_in_order(book, staging.where(~F.coalesce(faulty, F.lit(False))))
    merged = merge_runs_in_order(book, staging).select("trade_id", F.struct(*TRADE_COLUMNS[1:]).alias("_merged"))
    same = F.struct(*TRADE_COLUMNS[1:]).eqNullSafe(F.col("_merged"))
    return rebuilt.join(merged, "trade_id").select(*TRADE_COLUMNS, (~same).alias("changed"))
