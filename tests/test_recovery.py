"""Recovery jobs against sequential models: missed daily runs and a faulty day of staging."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import rules_model
import trade_record_model as model
from helpers import norm, row_key, rows
from tradeweave.operators import merge
from tradeweave.plans import catch_up, curation
from tradeweave.schema import AUDIT_SCHEMA, TRADE_COLUMNS
from tradeweave.session import fresh_dir
from tradeweave.sources import sinks, tables

TABLES = ["sf0.001", "odd"]


def as_rows(book):
    return sorted((tuple(norm(r[c]) for c in TRADE_COLUMNS) for r in book.values()), key=row_key)


def daily_model(lines):
    """Book and rejections of one run a day over landed lines, each starting from the book before."""
    book, by_day, rejected = {}, defaultdict(list), Counter()
    for r in sorted(lines, key=lambda r: (r.file_name, r.line_no)):
        reason, trade = model.decode(r.line)
        if reason:
            continue
        if r.file_name.startswith("landing/snapshot/"):
            book[trade["trade_id"]] = trade
        else:
            by_day[r.file_name.split("dt=")[1][:10]].append(dict(trade, seq=(r.file_name, r.line_no)))
    for day in sorted(by_day):
        book, out, _ = rules_model.reconcile(by_day[day], book, dt.date.fromisoformat(day), scope="all")
        rejected.update((day, e["trade_id"], reason) for e, reason in out)
    return as_rows(book), rejected


@pytest.mark.parametrize("which", TABLES)
def test_catch_up_resumes_from_the_last_export(spark, data_root, which):
    tables_dir = f"{data_root}/{which}"
    lines = tables.landing_lines(spark, tables_dir)
    want, want_rejected = daily_model(lines.collect())
    events, stored = (lines.where(F.col("file_name").startswith(f"landing/{kind}/")) for kind in ("events", "snapshot"))
    root, rejected = fresh_dir(spark, "test-catch-up"), fresh_dir(spark, "test-catch-up-rejected")

    # A catch-up that fails in the middle: the bad line stops the run of its day.
    days = sorted({d for d, _, _ in want_rejected})
    broken = events.withColumn("line", F.when(F.col("file_name").contains(f"dt={days[len(days) // 2]}"), F.raise_error(F.lit("made-up failure"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="made-up failure"):
        catch_up.catch_up(spark, broken, stored, root, "2026-03-09 12:00:00", rejected)
    first = sinks.current_version(spark, f"{root}/{days[0]}")
    book = catch_up.catch_up(spark, events, stored, root, "2026-03-09 12:00:00", rejected)
    assert rows(book) == want
    assert sinks.current_version(spark, f"{root}/{days[0]}") == first
    found = Counter()
    for day in days:
        found.update((day, r.trade_id, r.reason) for r in sinks.read_published_jsonl(spark, f"{rejected}/{day}", AUDIT_SCHEMA).collect())
    assert found == want_rejected


def merge_in_turn(book, staging):
    book = {r["trade_id"]: r for r in book}
    for r in sorted(staging, key=lambda r: r["run_id"]):
        held = book.get(r["trade_id"])
        newer = held and held["version"] is not None and r["version"] is not None and r["version"] >= held["version"]
        if held is None or newer:
            book[r["trade_id"]] = r
    return book


@pytest.mark.parametrize("which", TABLES)
def test_backing_out_a_day_equals_a_rebuild(spark, data_root, which):
    tables_dir = f"{data_root}/{which}"
    book, staging = ([r.asDict() for r in t(spark, tables_dir).collect()] for t in (tables.trade_book, tables.trade_staging))
    merged = merge_in_turn(book, staging)
    rebuilt = merge_in_turn(book, [r for r in staging if r["loaded_at"].date() != dt.date(2026, 3, 5)])
    want = [tuple(norm(r[c]) for c in TRADE_COLUMNS) + (any(r[c] != merged[t][c] for c in TRADE_COLUMNS),) for t, r in rebuilt.items()]
    got = rows(curation.back_out_faulty_day(spark, tables_dir))
    assert got == sorted(want, key=row_key)
    assert any(r[-1] for r in got)


def test_without_faulty_rows_nothing_changes(spark, sf001):
    book, staging = tables.trade_book(spark, sf001), tables.trade_staging(spark, sf001)
    got = merge.merge_without(book, staging, F.lit(None).cast("boolean"))
    assert got.where("changed").count() == 0
    assert rows(got.drop("changed")) == rows(merge.merge_runs_in_order(book, staging))
