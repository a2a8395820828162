"""The versioning and maturity rules on small hand-made cases (process date 2026-05-02)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradeweave.operators import reconcile as rc
from tradeweave.schema import TRADE_SCHEMA

D = "2026-05-02"


def trade(tid, version, maturity, updated, price, status="VALID"):
    return (
        tid, "FX-EMEA", "NORDBANK", "FXFWD", 250000, float(price), version, dt.date(2026, 5, 1),
        dt.date.fromisoformat(f"2026-{maturity}"), dt.datetime.fromisoformat(f"2026-{updated}:00"), status,
    )


def frames(spark, stored, events):
    ev_schema = "seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRADE_SCHEMA.fields)
    ev = spark.createDataFrame([(i + 1,) + e for i, e in enumerate(events)], ev_schema)
    st = spark.createDataFrame(stored, TRADE_SCHEMA)
    return rc.tag_events(ev, "seq").unionByName(rc.tag_stored(st, None))


def run(spark, stored, events, scope="touched"):
    tagged = frames(spark, stored, events)
    final = [(r.version, r.price, r.status) for r in rc.settle(tagged, process_date=D, scope=scope).collect()]
    dec = rc.decide(tagged, process_date=D)
    rejections = [r.decision for r in rc.rejected(dec).orderBy("seq").collect()]
    via_decisions = [
        (r.version, r.price, r.status)
        for r in rc.settle_from_decisions(dec, tagged.where(F.col("src") == 0), process_date=D, scope=scope).collect()
    ]
    assert sorted(final) == sorted(via_decisions)
    return final, rejections


CASES = [
    # name, stored, events, final, rejections
    ("lower version", [trade("T1", 7, "06-11", "04-28 16:20", 41.25)], [trade("T1", 5, "06-30", "05-02 07:45", 40)],
     [(7, 41.25, "VALID")], ["LOWER_VERSION"]),
    ("same version", [trade("T1", 4, "05-28", "04-30 11:05", 12.5)], [trade("T1", 4, "06-02", "05-02 13:10", 13.75)],
     [(4, 13.75, "VALID")], []),
    ("past maturity", [], [trade("T1", 6, "04-17", "05-02 08:30", 8)], [], ["INVALID_MATURITY_DATE"]),
    ("higher version", [trade("T1", 8, "05-30", "04-29 10:15", 77)], [trade("T1", 11, "06-15", "05-02 15:40", 78.5)],
     [(11, 78.5, "VALID")], []),
    ("time order first", [], [trade("T1", 2, "05-20", "05-02 10:00", 1), trade("T1", 3, "05-20", "05-02 09:00", 2)],
     [(3, 2.0, "VALID")], ["LOWER_VERSION"]),
    ("same time superseded", [],
     [trade("T1", 3, "05-20", "05-02 09:00", 1), trade("T1", 2, "05-20", "05-02 09:00", 2)], [(3, 1.0, "VALID")], []),
    ("matured version ignored", [],
     [trade("T1", 9, "05-01", "05-02 09:00", 1), trade("T1", 1, "05-20", "05-02 10:00", 2)],
     [(1, 2.0, "VALID")], ["INVALID_MATURITY_DATE"]),
    ("both rules fail", [trade("T1", 3, "05-20", "05-01 09:00", 1)], [trade("T1", 1, "05-01", "05-02 09:00", 2)],
     [(3, 1.0, "VALID")], ["INVALID_MATURITY_DATE"]),
    ("matures today", [], [trade("T1", 1, "05-02", "05-02 09:00", 1)], [(1, 1.0, "VALID")], []),
    ("older time replaces", [trade("T1", 3, "05-20", "05-02 09:00", 1)], [trade("T1", 3, "05-20", "05-01 09:00", 2)],
     [(3, 2.0, "VALID")], []),
    ("expired still blocks", [trade("T1", 3, "05-01", "05-01 09:00", 1)], [trade("T1", 2, "05-20", "05-02 09:00", 2)],
     [(3, 1.0, "EXPIRED")], ["LOWER_VERSION"]),
    ("expired is revived", [trade("T1", 3, "05-01", "05-01 09:00", 1)], [trade("T1", 3, "05-20", "05-02 09:00", 2)],
     [(3, 2.0, "VALID")], []),
    ("full tie", [], [trade("T1", 1, "05-20", "05-02 09:00", 1), trade("T1", 1, "05-20", "05-02 09:00", 2)],
     [(1, 2.0, "VALID")], []),
    ("running maximum, not the previous event", [],
     [trade("T1", 5, "05-20", "05-02 09:00", 1), trade("T1", 1, "05-20", "05-02 10:00", 2),
      trade("T1", 3, "05-20", "05-02 11:00", 3)],
     [(5, 1.0, "VALID")], ["LOWER_VERSION", "LOWER_VERSION"]),
]


@pytest.mark.parametrize("name,stored,events,final,rejections", CASES, ids=[c[0] for c in CASES])
def test_rule_case(spark, name, stored, events, final, rejections):
    got_final, got_rejections = run(spark, stored, events)
    assert got_final == final
    assert got_rejections == rejections


def test_stored_trade_expires_only_in_scope_all(spark):
    stored = [trade("T1", 5, "04-09", "03-30 17:25", 63.5)]
    assert run(spark, stored, [], scope="all")[0] == [(5, 63.5, "EXPIRED")]
    assert run(spark, stored, [], scope="touched")[0] == []


def test_decision_labels_and_positions(spark):
    stored = [trade("T1", 2, "05-20", "05-01 09:00", 1)]
    events = [
        trade("T1", 2, "05-20", "05-02 09:00", 2),
        trade("T1", 4, "05-20", "05-02 10:00", 3),
        trade("T1", 3, "05-20", "05-02 11:00", 4),
        trade("T1", 9, "05-01", "05-02 12:00", 5),
        trade("T2", 1, "05-20", "05-02 09:00", 6),
    ]
    dec = rc.decide(frames(spark, stored, events), process_date=D)
    got = [(r.trade_id, r.seq_in_key, r.prior_version, r.decision) for r in dec.orderBy("trade_id", "seq_in_key").collect()]
    assert got == [
        ("T1", 1, 2, "REPLACE"),
        ("T1", 2, 2, "UPGRADE"),
        ("T1", 3, 4, "LOWER_VERSION"),
        ("T1", 4, 4, "INVALID_MATURITY_DATE"),
        ("T2", 1, None, "NEW"),
    ]


def test_chunks_do_not_change_results(spark):
    """Many events of one trade spread over many time chunks equal one unchunked walk."""
    import random

    rnd = random.Random(7)
    events = []
    for i in range(300):
        minute = rnd.randrange(0, 600)
        tid = "HOT" if i % 3 else f"T{i % 7}"
        events.append(trade(tid, rnd.randrange(1, 30), rnd.choice(["05-01", "05-20"]),
                            f"05-02 {minute // 60:02d}:{minute % 60:02d}", i))
    tagged = frames(spark, [trade("HOT", 10, "05-20", "05-01 09:00", -1)], events)
    cols = ["seq", "prior_version", "seq_in_key", "decision"]
    whole = sorted(rc.decide(tagged, process_date=D, hot_rows=None).select(*cols).collect())
    assert sorted(rc.decide(tagged, process_date=D, hot_rows=0).select(*cols).collect()) == whole
    assert sorted(rc.decide(tagged, process_date=D, hot_rows=100).select(*cols).collect()) == whole


def test_run_clock_defaults(spark):
    import datetime as _dt

    from tradeweave.operators import audit

    stamped = spark.range(3).select(audit.run_timestamp().alias("t")).distinct().collect()
    assert len(stamped) == 1
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    assert abs((stamped[0].t - now).total_seconds()) < 120
    today = spark.range(1).select(rc.date_column(None).alias("d")).first().d
    assert today == _dt.datetime.now(_dt.timezone.utc).date()
