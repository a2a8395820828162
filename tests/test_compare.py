"""Two ways of reconciling the same events, compared with plain walks."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

import rules_model
from helpers import norm, row_key, rows
from tradeweave.plans import compare
from tradeweave.schema import TRADE_COLUMNS
from tradeweave.sources import messages, tables

TABLES = ["sf0.001", "odd"]
FIRST, LAST = dt.date(2026, 3, 2), dt.date(2026, 3, 9)


def plain(df, seq):
    """Rows as dicts with their arrival order; repeated rows once."""
    found = {r[seq]: {k: norm(v) for k, v in r.asDict().items()} for r in df.collect()}
    return [dict(r, seq=s) for s, r in sorted(found.items())]


def stored_rows(spark, tables_dir):
    return {r["trade_id"]: r for r in plain(tables.trade_snapshot(spark, tables_dir), "snap_seq")}


@pytest.mark.parametrize("which", TABLES)
def test_divergence_of_windows_and_batch(spark, data_root, which):
    tables_dir = f"{data_root}/{which}"
    stored = stored_rows(spark, tables_dir)
    sent = plain(messages.normalize(tables.trade_messages(spark, tables_dir)), "msg_id")
    windows, held = defaultdict(list), {}
    for e in sent:
        t = e["publish_ts"]
        windows[t.replace(minute=t.minute - t.minute % 5, second=0, microsecond=0)].append(e)
    for start in sorted(windows):
        for trade, row in rules_model.reconcile(windows[start], stored, LAST)[0].items():
            if trade not in held or row["version"] >= held[trade]["version"]:
                held[trade] = row
    want = []
    for trade, row in rules_model.reconcile(sent, stored, LAST)[0].items():
        differing = tuple(c for c in TRADE_COLUMNS if row[c] != held[trade][c])
        if differing:
            want.append((trade, row["version"], held[trade]["updated_at"], row["updated_at"], differing))
    assert rows(compare.stream_batch_divergence(spark, tables_dir)) == sorted(want, key=row_key)


def closing_rows(events, stored, day_of):
    """The book after each day's run, by (day, trade)."""
    by_day, out = defaultdict(list), {}
    for e in events:
        by_day[day_of(e)].append(e)
    for day in (FIRST + dt.timedelta(days=i) for i in range((LAST - FIRST).days + 1)):
        stored = rules_model.reconcile(by_day[day], stored, day, scope="all")[0]
        out.update({(day, trade): row for trade, row in stored.items()})
    return out


@pytest.mark.parametrize("which", TABLES)
def test_restated_closing_rows(spark, data_root, which):
    tables_dir = f"{data_root}/{which}"
    stored = stored_rows(spark, tables_dir)
    events = [e for e in plain(tables.trade_events(spark, tables_dir), "ingest_seq") if FIRST <= e["publish_ts"].date() <= LAST]
    published = closing_rows(events, stored, lambda e: e["publish_ts"].date())
    restated = closing_rows(events, stored, lambda e: min(max(e["updated_at"].date(), FIRST), LAST))
    want = []
    for key in published.keys() | restated.keys():
        old, new = published.get(key), restated.get(key)
        if old != new:
            want.append((*key, old and old["version"], *((new[c] if new else None) for c in TRADE_COLUMNS[1:])))
    assert want
    assert rows(compare.restate_closed_days(spark, tables_dir)) == sorted(want, key=row_key)
