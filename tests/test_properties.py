"""Property tests: random small histories against the sequential statement of the rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import rules_model
from helpers import norm, row_key
from tradeweave.operators import reconcile as rc
from tradeweave.schema import TRADE_COLUMNS, TRADE_SCHEMA

D = dt.date(2026, 5, 2)
BASE = dt.datetime(2026, 5, 2, 9, 0)

event = st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.integers(1, 6),                      # version
    st.sampled_from([-1, 0, 5]),            # maturity offset from the process date, days
    st.integers(0, 5),                      # updated_at offset, minutes (ties likely)
    st.integers(0, 3),                      # price
)
stored_row = st.tuples(st.sampled_from(["A", "B", "D"]), st.integers(1, 6), st.sampled_from([-1, 5]))


def _trade(tid, version, maturity_days, minutes, price):
    return {
        "trade_id": tid, "portfolio": "FX-EMEA", "counterparty": "NORDBANK", "instrument": "FXFWD", "quantity": 1,
        "price": float(price), "version": version, "trade_date": dt.date(2026, 5, 1),
        "maturity_date": D + dt.timedelta(days=maturity_days), "updated_at": BASE + dt.timedelta(minutes=minutes),
        "status": "VALID",
    }


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(event, max_size=12), stored=st.lists(stored_row, max_size=3, unique_by=lambda r: r[0]),
       scope=st.sampled_from(["touched", "all"]), hot=st.sampled_from([None, 0, 3]))
def test_rules_match_sequential_walk(spark, events, stored, scope, hot):
    ev = [dict(_trade(*e), seq=i + 1) for i, e in enumerate(events)]
    st_rows = {s[0]: _trade(s[0], s[1], s[2], -60, 9) for s in stored}
    finals, rejected, labels = rules_model.reconcile(ev, st_rows, D, scope=scope)

    schema = "seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRADE_SCHEMA.fields)
    edf = spark.createDataFrame([tuple([e["seq"]] + [e[c] for c in TRADE_COLUMNS]) for e in ev], schema)
    sdf = spark.createDataFrame([tuple(r[c] for c in TRADE_COLUMNS) for r in st_rows.values()], TRADE_SCHEMA)
    tagged = rc.tag_events(edf, "seq").unionByName(rc.tag_stored(sdf, None))

    want_final = sorted((tuple(norm(f[c]) for c in TRADE_COLUMNS) for f in finals.values()), key=row_key)
    got_final = sorted((tuple(norm(x) for x in r) for r in rc.settle(tagged, process_date=D, scope=scope).collect()), key=row_key)
    assert got_final == want_final

    dec = rc.decide(tagged, process_date=D, hot_rows=hot)
    got = sorted((r.seq, r.decision, r.prior_version) for r in dec.collect())
    assert got == sorted((e["seq"], label, prior) for e, label, prior in labels)

    if scope == "touched":
        via = rc.settle_from_decisions(dec, tagged.where(F.col("src") == 0), process_date=D)
        assert sorted((tuple(norm(x) for x in r) for r in via.collect()), key=row_key) == want_final


def test_partitioning_changes_nothing(spark, sf001):
    """Spreading or reordering the inputs across partitions leaves decisions and final rows unchanged."""
    from helpers import rows
    from tradeweave.plans import reconcile

    tagged = reconcile.tagged_inputs(spark, sf001)
    shuffled = tagged.repartition(7, "version").sortWithinPartitions(F.rand(3))
    assert rows(rc.settle(tagged, process_date="2026-03-09")) == rows(rc.settle(shuffled, process_date="2026-03-09"))
    cols = ["seq", "trade_id", "prior_version", "seq_in_key", "decision"]
    assert rows(rc.decide(tagged, process_date="2026-03-09").select(*cols)) == rows(
        rc.decide(shuffled, process_date="2026-03-09", hot_rows=0).select(*cols))
