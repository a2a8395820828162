"""BI aggregates over the curated book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def exact_sum(value: F.Column) -> F.Column:
    """Sum of doubles accumulated exactly (as decimals) and rounded once to a double.

    The result does not depend on how rows are spread over partitions or in
    which order they are added, unlike a running double sum.
    """
    return F.sum(value.cast("decimal(38,6)")).cast("double")


def _has_notional() -> F.Column:
    return F.col("quantity").isNotNull() & F.col("price").isNotNull()


def exposure(book: DataFrame) -> DataFrame:
    """Live trades and gross notional per (portfolio, counterparty)."""
    live = book.where(F.col("status") == "VALID")
    gross = exact_sum(F.when(_has_notional(), F.abs(F.col("quantity").cast("double") * F.col("price"))))
    return live.groupBy("portfolio", "counterparty").agg(
        F.count(F.lit(1)).alias("n_trades"), gross.alias("gross_notional")
    )


def maturity_ladder(book: DataFrame) -> DataFrame:
    """Trades and signed notional by maturity month and instrument."""
    rows = book.where(F.col("maturity_date").isNotNull())
    notional = exact_sum(F.when(_has_notional(), F.col("quantity").cast("double") * F.col("price")))
    return rows.groupBy(F.date_format("maturity_date", "yyyy-MM").alias("maturity_month"), "instrument").agg(
        F.count(F.lit(1)).alias("n_trades"), notional.alias("notional")
    )


def top_counterparties(book: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` counterparties by gross notional of live trades (ties by name)."""
    live = book.where((F.col("status") == "VALID") & F.col("counterparty").isNotNull() & _has_notional())
    g = live.groupBy("counterparty").agg(
        exact_sum(F.abs(F.col("quantity").cast("double") * F.col("price"))).alias("gross_notional"),
        F.count(F.lit(1)).alias("n_trades"),
    )
    ordering = [F.col("gross_notional").desc(), F.col("counterparty").asc()]
    best = g.orderBy(*ordering).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        "counterparty",
        "gross_notional",
        "n_trades",
    )


def timeline(versions: DataFrame, first: str, last: str) -> DataFrame:
    """Live trades and gross notional per portfolio at every full hour from ``first`` to ``last``.

    ``versions`` has the rows that trades go through: ``portfolio``, ``quantity``,
    ``price``, ``maturity_date`` and the times ``valid_from`` (null: always) and
    ``valid_to`` (null: for ever). Each row enters at one hour and leaves at another, so the sums
    change only there: entries and exits are added up per hour and carried forward,
    instead of counting every trade at every hour.
    """
    start, end = (F.unix_seconds(F.lit(t).cast("timestamp")) / 3600 for t in (first, last))

    def hour(at: F.Column) -> F.Column:
        return F.ceil(F.unix_seconds(at) / 3600)

    matured = hour(F.date_add("maturity_date", 1).cast("timestamp"))
    # The first hour from which on the row counts, and the first at which it no longer does.
    enters = F.greatest(start, F.coalesce(hour(F.col("valid_from")), start)).cast("long")
    leaves = F.least(end + 1, F.coalesce(hour(F.col("valid_to")), end + 1), matured).cast("long")
    amount = F.abs(F.col("quantity").cast("double") * F.col("price")).cast("decimal(38,6)")
    spans = versions.select("portfolio", amount.alias("amount"), enters.alias("enters"), leaves.alias("leaves")).where("enters < leaves")
    steps = F.array(F.struct(F.col("enters").alias("hour"), F.lit(1).alias("n"), F.col("amount")), F.struct(F.col("leaves").alias("hour"), F.lit(-1).alias("n"), (-F.col("amount")).alias("amount")))
    changes = spans.select("portfolio", F.explode(steps).alias("s")).groupBy("portfolio", "s.hour").agg(F.sum("s.n").alias("n"), F.sum("s.amount").alias("amount"))
    # At most one row for each hour.
    by_hour = Window.partitionBy("portfolio").orderBy("hour")
    held = changes.select("portfolio", "hour", F.sum("n").over(by_hour).alias("n_trades"), F.sum("amount").over(by_hour).alias("gross"), (F.coalesce(F.lead("hour").over(by_hour), (end + 1).cast("long")) - 1).alias("until"))
    hours = held.where("n_trades > 0").select("portfolio", "n_trades", "gross", F.explode(F.sequence("hour", "until")).alias("hour"))
    return hours.select(F.timestamp_seconds(F.col("hour") * 3600).alias("as_of"), "portfolio", "n_trades", F.col("gross").cast("double").alias("gross_notional"))
