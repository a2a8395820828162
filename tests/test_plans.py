"""Physical plans: shuffles, pushed filters and no Python evaluation in the hot paths."""

from __future__ import annotations

import re

from tradeweave.plans import ingest, reconcile


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> int:
    stages = len(set(re.findall(r"ShuffleQueryStage (\d+)", plan)))
    exchanges = len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobinPartitioning|SinglePartition)", plan))
    return max(stages, exchanges - plan.count("ReusedExchange"))


def test_final_state_is_one_shuffle(spark, sf001):
    plan = _plan(reconcile.reconcile_trades(spark, sf001))
    assert "Python" not in plan
    assert _shuffles(plan) == 1


def test_decisions_without_hot_keys_use_two_shuffles(spark, sf001):
    df = reconcile.event_decisions(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    # one for the stored-row reduction, one for the window over trades
    assert _shuffles(plan) <= 2


def test_maturity_filter_reaches_the_scan(spark, sf001):
    df = reconcile.reject_past_maturity(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*maturity_date", plan)


def test_decoding_has_no_python_and_prunes_columns(spark, sf001):
    from tradeweave.sources import messages, tables

    df = messages.normalize(tables.trade_messages(spark, sf001))
    plan = _plan(df)
    assert "Python" not in plan
    assert "ArrowEval" not in plan
    assert "ReadSchema: struct<msg_id:bigint,publish_ts:timestamp,value:binary>" in plan
