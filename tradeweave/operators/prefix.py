"""Skew-safe ordered scans within a key.

A window partitioned by trade sorts a trade's whole history in one task; one
trade may hold a large share of all rows. These helpers find such hot keys
with a bounded count and scan only them in chunks that are contiguous in the
scan order (a time bucket or an arrival-sequence bucket): each chunk is
aggregated, the aggregates are carried across the chunks of the key with a
window over the much smaller chunk table, and a window inside each chunk
finishes the scan. Ordinary keys take one window partition each, which needs a
single shuffle. Results equal a single window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# A key with at least this many rows is scanned in chunks; smaller keys are
# scanned with one window partition each.
HOT_KEY_ROWS = 1_000_000
# Bound on the number of hot keys, so that their list is small enough to
# broadcast. The largest keys come first, so a key beyond the bound holds less
# than one ten-thousandth of all rows; it is scanned whole like any other small key.
MAX_HOT_KEYS = 10_000
# Parameter value meaning "use HOT_KEY_ROWS as set when the scan is planned".
AUTO = "auto"


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int | None = None, max_keys: int = MAX_HOT_KEYS):
    """The keys holding at least ``min_rows`` rows (default ``HOT_KEY_ROWS``), at
    most ``max_keys`` of them.

    Counting is a partial aggregation (one small row per key and partition is
    shuffled) and the result is bounded by ``max_keys``.
    """
    if min_rows is None:
        min_rows = HOT_KEY_ROWS
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= F.lit(min_rows))
    return counts.orderBy(F.col("_n").desc()).limit(max_keys).select(*keys).collect()


def _split_hot(df: DataFrame, keys: Sequence[str], hot_rows, max_hot: int):
    """(ordinary rows, hot rows); hot rows is None when no key is hot."""
    if hot_rows == AUTO:
        hot_rows = HOT_KEY_ROWS
    if hot_rows is None:
        return df, None
    if isinstance(hot_rows, list):
        hot = hot_rows[:max_hot]
    elif hot_rows <= 0:
        return None, df
    else:
        # Only emitted rows count towards hotness; contributor rows are one per
        # key (a stored row), and filtering them out lets the optimizer drop
        # their branch from the counting job.
        hot = hot_keys(df.where(F.col("_pemit")) if "_pemit" in df.columns else df, keys, hot_rows, max_hot)
    if not hot:
        return df, None
    schema = df.select(*keys).schema
    hot_df = F.broadcast(df.sparkSession.createDataFrame(hot, schema))
    return df.join(hot_df, list(keys), "left_anti"), df.join(hot_df, list(keys), "left_semi")


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Sequence[Column],
    order: Sequence[Column],
    value: Column,
    emit: Column | None = None,
    out_max: str = "prior_max",
    out_pos: str = "pos_in_key",
    hot_rows: int | str | None = AUTO,
    max_hot: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Running maximum of ``value`` over the strictly earlier rows of each key.

    Rows where ``emit`` is false only contribute (they must sort before every
    emitted row of their key, e.g. a stored row). Emitted rows get ``out_max``
    (null when no earlier value) and ``out_pos``, their 1-based position among
    the emitted rows of the key.

    Keys with at least ``hot_rows`` rows are scanned in chunks (``chunk``
    expressions must be non-decreasing along ``order`` within a key); other
    keys use one window partition each. ``hot_rows=0`` chunks every key,
    ``hot_rows=None`` chunks none, and a list of key rows (from ``hot_keys``)
    names the hot keys directly.
    """
    emit_col = F.lit(True) if emit is None else emit
    base = df.select("*", value.alias("_pval"), emit_col.cast("boolean").alias("_pemit"))
    ordinary, hot = _split_hot(base, keys, hot_rows, max_hot)
    parts = []
    if ordinary is not None:
        parts.append(_prior_max_whole(ordinary, keys, order, out_max, out_pos))
    if hot is not None:
        parts.append(_prior_max_chunked(hot, keys, chunk, order, out_max, out_pos))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.drop("_pval", "_pemit")


def _prior_max_whole(base: DataFrame, keys, order, out_max: str, out_pos: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("_pemit").asc(), *order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = base.select(
        "*",
        F.max("_pval").over(before).alias(out_max),
        F.sum(F.col("_pemit").cast("long")).over(upto).alias(out_pos),
    )
    return labelled.where(F.col("_pemit"))


def _prior_max_chunked(base: DataFrame, keys, chunk, order, out_max: str, out_pos: str) -> DataFrame:
    names = [f"_pchunk{i}" for i in range(len(chunk))]
    base = base.select("*", *[F.when(F.col("_pemit"), c).alias(n) for c, n in zip(chunk, names)])
    per_chunk = base.groupBy(*keys, "_pemit", *names).agg(
        F.max("_pval").alias("_cmax"), F.count(F.lit(1)).alias("_cn")
    )
    before = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_pemit").asc(), *[F.col(n).asc_nulls_first() for n in names])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    emitted_n = F.when(F.col("_pemit"), F.col("_cn")).otherwise(F.lit(0))
    carry = (
        per_chunk.select(
            *keys,
            "_pemit",
            *names,
            F.max("_cmax").over(before).alias("_carry_max"),
            F.coalesce(F.sum(emitted_n).over(before), F.lit(0)).cast("long").alias("_carry_n"),
        )
        .where(F.col("_pemit"))
        .drop("_pemit")
    )
    rows = base.where(F.col("_pemit")).join(carry, on=[*keys, *names], how="inner")
    inside = Window.partitionBy(*keys, *names).orderBy(*order)
    labelled = rows.select(
        "*",
        F.greatest(
            F.col("_carry_max"), F.max("_pval").over(inside.rowsBetween(Window.unboundedPreceding, -1))
        ).alias(out_max),
        (F.col("_carry_n") + F.row_number().over(inside)).alias(out_pos),
    )
    return labelled.drop("_carry_max", "_carry_n", *names)


def next_value(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Sequence[Column],
    order: Sequence[Column],
    value: Column,
    out: str = "next_value",
    hot_rows: int | str | None = AUTO,
    max_hot: int = MAX_HOT_KEYS,
) -> DataFrame:
    """``value`` of the next row of the same key in ``order`` (null for the last).

    Hot keys (see ``prior_max``) are handled in chunks: inside a chunk this is
    ``lead``, and the last row of a chunk takes the first value of the key's
    next chunk, found with ``lead`` over the chunk table.
    """
    base = df.select("*", value.alias("_nval"))
    ordinary, hot = _split_hot(base, keys, hot_rows, max_hot)
    parts = []
    if ordinary is not None:
        w = Window.partitionBy(*keys).orderBy(*order)
        parts.append(ordinary.select("*", F.lead("_nval").over(w).alias(out)))
    if hot is not None:
        parts.append(_next_value_chunked(hot, keys, chunk, order, out))
    res = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return res.drop("_nval")


def _next_value_chunked(base: DataFrame, keys, chunk, order, out: str) -> DataFrame:
    names = [f"_nchunk{i}" for i in range(len(chunk))]
    base = base.select("*", *[c.alias(n) for c, n in zip(chunk, names)])
    first = base.groupBy(*keys, *names).agg(F.min(F.struct(*order, F.col("_nval").alias("v"))).alias("_first"))
    following = Window.partitionBy(*keys).orderBy(*[F.col(n) for n in names])
    nxt = first.select(*keys, *names, F.lead(F.col("_first.v")).over(following).alias("_next_chunk_first"))
    rows = base.join(nxt, on=[*keys, *names], how="inner")
    inside = Window.partitionBy(*keys, *names).orderBy(*order)
    last_in_chunk = F.lead(F.lit(1)).over(inside).isNull()
    labelled = rows.select(
        "*",
        F.when(last_in_chunk, F.col("_next_chunk_first")).otherwise(F.lead("_nval").over(inside)).alias(out),
    )
    return labelled.drop("_next_chunk_first", *names)
