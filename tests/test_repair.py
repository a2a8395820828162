"""Repaired lines and followed-up rejections against plain loops."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import rules_model
import trade_record_model as model
from helpers import norm, row_key, rows
from tradeweave.plans import reconcile, repair
from tradeweave.schema import LANDING_SCHEMA, TRADE_SCHEMA
from tradeweave.session import fresh_dir, fresh_table_name
from tradeweave.sources import landing, sinks, tables

DAY = dt.date(2026, 3, 9)
TABLES = ["sf0.001", "odd"]


def mend(line):
    """The trade of a line after repair, or None."""
    text = line.strip(model.WS).removeprefix("\ufeff")
    obj = model.parse_object(text)
    when = obj and obj.get("updated_at")
    if isinstance(when, str) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", when, re.ASCII):
        whole = dt.datetime.fromisoformat(re.sub(r"\.\d+", "", when))
        text = json.dumps(dict(obj, updated_at=whole.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")))
    return model.decode(text)[1]


def outcomes(lines):
    """(file, line, reason, outcome, trade, version, time) of every quarantined event line."""
    stored, events, bad = {}, [], []
    for r in sorted(lines, key=lambda r: (r.file_name, r.line_no)):
        if not r.line.strip(model.WS):
            continue
        reason, trade = model.decode(r.line)
        is_event = r.file_name.startswith("landing/events/")
        if reason and is_event:
            bad.append((r, reason))
        elif trade and is_event:
            events.append(dict(trade, seq=(r.file_name, r.line_no)))
        elif trade:
            stored[trade["trade_id"]] = trade
    book, _, _ = rules_model.reconcile(events, stored, DAY, scope="all")
    mended = [(r, reason, mend(r.line)) for r, reason in bad]
    replayed = [dict(t, seq=(r.file_name, r.line_no), why=reason) for r, reason, t in mended if t]
    _, _, labels = rules_model.reconcile(replayed, book, DAY)
    accepted = ("NEW", "REPLACE", "UPGRADE")
    out = [(*e["seq"], e["why"], "ACCEPTED" if d in accepted else d, e["trade_id"], e["version"], e["updated_at"]) for e, d, _ in labels]
    return sorted(out + [(r.file_name, r.line_no, reason, "UNREPAIRED", None, None, None) for r, reason, t in mended if not t], key=row_key)


@pytest.mark.parametrize("which", TABLES)
def test_every_quarantined_event_line_has_one_outcome(spark, data_root, which):
    tables_dir = f"{data_root}/{which}"
    want = outcomes(tables.landing_lines(spark, tables_dir).collect())
    assert rows(repair.repair_and_replay(spark, tables_dir)) == want
    assert len({r[:2] for r in want}) == len(want)


def line(**changes):
    """A made-up trade line."""
    trade = {"trade_id": "T1", "portfolio": "P", "counterparty": "C", "instrument": "BOND", "quantity": 1, "price": 1.5, "version": 2,
             "trade_date": "2026-03-01", "maturity_date": "2027-03-01", "updated_at": "2026-03-08T23:30:00Z"}
    return json.dumps(trade | changes)


def test_replay_writes_each_line_to_its_output(spark):
    texts = [
        "\ufeff" + line(),
        line(updated_at="2026-03-08T23:30:00.999-01:00", version=1),
        line(updated_at="2026-03-09T01:00:00+01:00", maturity_date="2026-03-08"),
        line(updated_at="2026-03-09T01:00:00+0100"),
        "\ufeff\ufeff" + line(),
        "{}",
    ]
    landed = spark.createDataFrame([("landing/events/made-up", i, t) for i, t in enumerate(texts)], LANDING_SCHEMA)
    audit, quarantine, valid = fresh_table_name("audit"), fresh_table_name("quarantine"), fresh_dir(spark, "test-replay")
    sinks.append_table(landing.quarantine(landed), quarantine, fresh_dir(spark, quarantine))
    got = repair.replay(
        spark.table(quarantine).where("line_no < 5"), spark.createDataFrame([], TRADE_SCHEMA), DAY, valid_folder=valid, rejected_table=audit,
        quarantine_table=quarantine, kept=spark.table(quarantine).where("line_no = 5"),
    )
    assert [(r[1], r[3], r[6]) for r in rows(got)] == [
        (0, "ACCEPTED", dt.datetime(2026, 3, 8, 23, 30)),
        (1, "LOWER_VERSION", dt.datetime(2026, 3, 9, 0, 30)),
        (2, "INVALID_MATURITY_DATE", dt.datetime(2026, 3, 9)),
        (3, "UNREPAIRED", None),
        (4, "UNREPAIRED", None),
    ]
    assert sorted(r.line_no for r in spark.table(quarantine).collect()) == [3, 4, 5]
    assert Counter(r.reason for r in spark.table(audit).collect()) == {"LOWER_VERSION": 1, "INVALID_MATURITY_DATE": 1}
    assert [r.version for r in sinks.read_published_jsonl(spark, valid, TRADE_SCHEMA).collect()] == [2]


def followed(decided, published):
    """Each rejection with the next accepted arrival of its trade."""
    out, seen = [], {}
    for r in sorted({(r.ingest_seq, r.trade_id, r.version, r.decision) for r in decided}, reverse=True):
        seq, trade, version, decision = r
        if decision in ("NEW", "REPLACE", "UPGRADE"):
            seen[trade] = (seq, version)
            continue
        next_seq, next_version = seen.get(trade, (None, None))
        wait = next_seq and (published[next_seq] - published[seq]) // dt.timedelta(seconds=1)
        out.append((seq, trade, version, decision, next_seq, next_version, wait))
    return sorted(out, key=row_key)


@pytest.mark.parametrize("which", TABLES)
def test_rejections_are_followed_up_and_published_once(spark, data_root, which):
    tables_dir, target = f"{data_root}/{which}", fresh_dir(spark, "test-rejected-topic")
    published = {r.ingest_seq: norm(r.publish_ts) for r in tables.trade_events(spark, tables_dir).collect()}
    want = followed(reconcile.event_decisions(spark, tables_dir).collect(), published)
    assert rows(repair.rejection_follow_up(spark, tables_dir, target)) == want
    sent = spark.read.parquet(target).collect()
    assert Counter((r.key, json.loads(r.value)["reason"]) for r in sent) == Counter((r[1], r[3]) for r in want)


def test_follow_up_of_a_hot_trade_in_chunks(spark, sf001, monkeypatch):
    monkeypatch.setattr(repair, "ARRIVAL_CHUNK", 7)
    decided = reconcile.decisions(spark, sf001).withColumn("publish_ts", F.col("updated_at")).checkpoint()
    assert rows(repair.follow_up(decided, hot_rows=0)) == rows(repair.follow_up(decided, hot_rows=None))
