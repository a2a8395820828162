"""Bounded-memory estimates: heavy hitters, quantiles, distinct counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01, max_error: float = 0.001) -> DataFrame:
    """Keys whose share of rows is at least ``min_share``, with estimated shares.

    One aggregation counts the rows and keeps a frequent-items sketch, whose
    estimates exceed the true counts by at most 3.5 rows in every
    ``tracked``. That is held to half of ``max_error``, so every key at or above
    ``min_share`` is reported and none below ``min_share - max_error``.
    """
    tracked = math.ceil(3.5 / (max_error / 2))
    most = math.ceil(1 / (min_share - max_error))
    counted = df.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(`{key}`, {most}, {tracked})").alias("top"))
    found = counted.select("n", F.explode("top").alias("t")).where("t.item IS NOT NULL")
    share = (F.col("t.count") / F.col("n")).alias("est_share")
    return found.select(F.col("t.item").alias(key), share).where(F.col("est_share") >= min_share - max_error / 2)


def price_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 99th percentile of price per instrument (rank error about n/accuracy)."""
    q = F.percentile_approx("price", [0.5, 0.99], accuracy)
    return events.groupBy("instrument").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "instrument", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")
    )
