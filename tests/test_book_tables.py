"""Jobs that rewrite the book in a catalog table give what the plain ones compute."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import rows
from tradeweave.operators import merge
from tradeweave.plans import book_tables, books, reconcile
from tradeweave.schema import TRADE_COLUMNS
from tradeweave.sources import tables


@pytest.mark.parametrize("name", ["merge_upsert", "expire_sweep"])
def test_rewritten_table_equals_the_plain_result(spark, sf001, name):
    assert rows(getattr(book_tables, name)(spark, sf001)) == rows(getattr(books, name)(spark, sf001).select(*TRADE_COLUMNS))


def test_one_more_run_is_staged_and_merged(spark, sf001):
    run = reconcile.reconcile_trades(spark, sf001).select(
        F.lit(book_tables.NEXT_RUN).cast("long").alias("run_id"), F.lit("2026-03-09 12:00:00").cast("timestamp").alias("loaded_at"), "*"
    )
    source = merge.latest_staged(tables.trade_staging(spark, sf001).unionByName(run))
    assert rows(book_tables.stage_then_merge(spark, sf001)) == rows(merge.merge(tables.trade_book(spark, sf001), source))
