"""Every job with a SQL statement of its result equals that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck, duck_rows, rows
from sql_oracles import PAIRS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    import os

    path = f"{data_root}/{request.param}"
    if not os.path.exists(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_result_sql(spark, tables_dir, name):
    job, sql = PAIRS[name]
    got = rows(job(spark, tables_dir))
    want = duck_rows(duck(tables_dir), sql)
    assert_same(got, want)


def test_chunked_scans_match_result_sql(spark, tables_dir):
    """Every trade scanned in chunks gives the same decisions, history and order."""
    from pyspark.sql import functions as F

    from tradeweave.operators import prefix, reconcile as rc
    from tradeweave.plans import reconcile, reports

    dec = rc.decide(reconcile.tagged_inputs(spark, tables_dir), process_date="2026-03-09", hot_rows=0)
    got = dec.select(F.col("seq").alias("ingest_seq"), "trade_id", "version", "updated_at", "prior_version",
                     "decision", F.col("seq_in_key").alias("seq_in_trade"))
    assert rows(got) == duck_rows(duck(tables_dir), reconcile.DECISIONS_SQL)
    old = prefix.HOT_KEY_ROWS
    try:
        prefix.HOT_KEY_ROWS = 1
        assert rows(reports.out_of_order_events(spark, tables_dir)) == duck_rows(duck(tables_dir), reports.OUT_OF_ORDER_SQL)
        assert rows(reports.trade_version_history(spark, tables_dir)) == duck_rows(
            duck(tables_dir), reports.TRADE_VERSION_HISTORY_SQL)
    finally:
        prefix.HOT_KEY_ROWS = old
