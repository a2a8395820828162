"""Sinks read back losslessly; curation jobs are idempotent and match their models."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

import rules_model
import trade_record_model as model
from helpers import duck, duck_rows, norm, row_key, rows
from tradeweave.operators import merge
from tradeweave.plans import books, curation, ingest, outputs, reconcile
from tradeweave.schema import TRADE_COLUMNS
from tradeweave.session import fresh_dir, fresh_table_name, local_path
from tradeweave.sources import sinks, tables


def test_valid_jsonl_round_trip(spark, sf01):
    folder = fresh_dir(spark, "test-valid")
    got = outputs.sink_valid_jsonl(spark, sf01, folder)
    assert rows(got) == rows(reconcile.reconcile_trades(spark, sf01))
    version = local_path(sinks.current_version(spark, folder))
    assert len(glob.glob(f"{version}/part-*.json")) > 1
    first = sinks.current_version(spark, folder)
    outputs.sink_valid_jsonl(spark, sf01, folder)
    assert sinks.current_version(spark, folder) != first


def test_rejected_jsonl_round_trip(spark, sf01):
    got = outputs.sink_rejected_jsonl(spark, sf01)
    assert rows(got) == rows(reconcile.rejection_audit(spark, sf01))


def test_valid_table_appends(spark, sf01):
    name = fresh_table_name("valid_test")
    first = outputs.sink_valid_table(spark, sf01, name)
    want = rows(reconcile.reconcile_trades(spark, sf01))
    assert rows(first) == want
    second = outputs.sink_valid_table(spark, sf01, name)
    assert rows(second) == sorted(want + want, key=row_key)


def test_rejected_table_partitioned(spark, sf01):
    name = fresh_table_name("rejected_test")
    got = outputs.sink_rejected_table(spark, sf01, name)
    want = rows(reconcile.rejection_audit(spark, sf01).withColumn("rejected_date", F.lit(dt.date(2026, 3, 9))))
    assert rows(got) == want
    assert spark.sql(f"SHOW PARTITIONS {name}").collect()[0][0] == "rejected_date=2026-03-09"


def test_book_export_round_trip(spark, odd):
    got = outputs.export_book_snapshot(spark, odd)
    assert rows(got) == rows(tables.trade_book(spark, odd))


def test_merge_is_idempotent(spark, sf01):
    book = tables.trade_book(spark, sf01)
    source = merge.latest_staged(tables.trade_staging(spark, sf01))
    once = merge.merge(book, source)
    assert rows(merge.merge(once, source)) == rows(once)


def _book_model(book_rows, staging_rows):
    book = {r["trade_id"]: r for r in book_rows}
    for run in sorted({r["run_id"] for r in staging_rows}):
        for r in {r["trade_id"]: r for r in staging_rows if r["run_id"] == run}.values():
            t = book.get(r["trade_id"])
            src = {c: r[c] for c in TRADE_COLUMNS}
            if t is None:
                book[r["trade_id"]] = src
            elif src["version"] is not None and t["version"] is not None and src["version"] >= t["version"]:
                book[r["trade_id"]] = src
    return book


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_merge_runs_in_order_matches_sequential_merges(spark, data_root, which):
    d = f"{data_root}/{which}"
    book = [r.asDict() for r in tables.trade_book(spark, d).collect()]
    staging = [r.asDict() for r in tables.trade_staging(spark, d).collect()]
    want = sorted((tuple(norm(v[c]) for c in TRADE_COLUMNS) for v in _book_model(book, staging).values()), key=row_key)
    assert rows(books.merge_runs_in_order(spark, d)) == want


def test_stage_then_merge_reruns_cleanly(spark, sf01):
    staging, book, audit_table = fresh_table_name("stg"), fresh_table_name("book"), fresh_table_name("aud")
    sinks.append_table(tables.trade_staging(spark, sf01), staging, fresh_dir(spark, staging), ["run_id"])
    sinks.append_table(tables.trade_book(spark, sf01), book, fresh_dir(spark, book))
    empty = reconcile.rejection_audit(spark, sf01).limit(0).select(
        "*", F.lit(None).cast("long").alias("run_id"), F.lit(None).cast("date").alias("rejected_date")
    )
    sinks.append_table(empty, audit_table, fresh_dir(spark, audit_table), ["rejected_date"])
    ev, sn = tables.trade_events(spark, sf01), tables.trade_snapshot(spark, sf01)
    args = dict(staging_table=staging, book_table=book, audit_table=audit_table, run_id=999999)
    first = rows(curation.stage_then_merge(spark, ev, sn, **args))
    n_staging, n_audit = spark.table(staging).count(), spark.table(audit_table).count()
    second = rows(curation.stage_then_merge(spark, ev, sn, **args))
    assert first == second
    assert spark.table(staging).count() == n_staging
    assert spark.table(audit_table).count() == n_audit == reconcile.rejection_audit(spark, sf01).count()

    con = duck(sf01)
    con.execute(
        "CREATE VIEW staging2 AS SELECT * FROM trade_staging UNION ALL "
        "SELECT 999999 AS run_id, TIMESTAMP '2026-03-09 12:00:00' AS loaded_at, * FROM ("
        + reconcile.RECONCILE_TOUCHED_SQL + ")"
    )
    sql = books.MERGE_UPSERT_SQL.replace("FROM trade_staging", "FROM staging2")
    assert first == duck_rows(con, sql)


def test_expire_book_rewrites_table(spark, odd):
    name = fresh_table_name("book_expiry")
    sinks.append_table(tables.trade_book(spark, odd), name, fresh_dir(spark, name))
    got = curation.expire_book(spark, name)
    assert rows(got) == rows(books.expire_sweep(spark, odd))
    assert rows(spark.table(name)) == rows(got)


def test_daily_runs_match_closed_form(spark, sf001):
    root = fresh_dir(spark, "rollforward-test")
    initial = books.dedupe_snapshot(spark, sf001)
    final = curation.roll_forward(spark, tables.trade_events(spark, sf001), initial, root=root)
    audit = spark.read.parquet(f"{root}/rejected")
    loop_counts = audit.groupBy("run_date", "reason", F.col("payload.portfolio").alias("portfolio")).agg(
        F.count(F.lit(1)).alias("n_rejected"), F.countDistinct("trade_id").alias("n_trades")
    )
    assert rows(loop_counts) == rows(curation.daily_rejection_counts(spark, sf001))
    tagged, _ = curation.daily_decisions(tables.trade_events(spark, sf001), initial)
    from tradeweave.operators import reconcile as rc

    closed = rc.settle(tagged, process_date=F.col("run_date"), status_date="2026-03-09",
                       order=("run_date", "updated_at", "version", "seq"), scope="all")
    assert rows(final.select(*TRADE_COLUMNS)) == rows(closed)


def _landed(d):
    events, stored = [], {}
    for f, n, line in duckdb.sql(f"SELECT file_name, line_no, line FROM read_parquet('{d}/landing_lines.parquet')"
                                 " ORDER BY file_name, line_no").fetchall():
        if line.strip(model.WS) == "":
            continue
        reason, rec = model.decode(line)
        if reason:
            continue
        if f.startswith("landing/events/"):
            events.append(dict(rec, seq=(f, n), file_name=f))
        elif f.startswith("landing/snapshot/"):
            stored[rec["trade_id"]] = rec
    return events, stored


def _final_rows(finals, extra=()):
    return sorted((tuple(extra) + tuple(norm(v[c]) for c in TRADE_COLUMNS) for v in finals.values()), key=row_key)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_batch_files_job_matches_model(spark, data_root, which):
    sf01 = f"{data_root}/{which}"
    events, stored = _landed(sf01)
    finals, rejected, _ = rules_model.reconcile(events, stored, dt.date(2026, 3, 9))
    assert rows(outputs.batch_reconcile_files(spark, sf01)) == _final_rows(finals)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_hourly_runs_match_model(spark, data_root, which):
    sf01 = f"{data_root}/{which}"
    events, stored = _landed(sf01)
    by_file = collections.defaultdict(list)
    for e in events:
        by_file[e["file_name"]].append(e)
    want = []
    for f, evs in by_file.items():
        d = dt.date.fromisoformat(f.split("dt=")[1][:10])
        finals, _, _ = rules_model.reconcile(evs, stored, d)
        want += [(f,) + tuple(norm(v[c]) for c in TRADE_COLUMNS) for v in finals.values()]
    assert rows(ingest.hourly_file_runs(spark, sf01)) == sorted(want, key=row_key)


def test_daily_states_match_sequential_runs(spark, sf001):
    root = fresh_dir(spark, "rollforward-states")
    initial = books.dedupe_snapshot(spark, sf001)
    curation.roll_forward(spark, tables.trade_events(spark, sf001), initial, root=root)
    written = spark.read.parquet(f"{root}/state").select("state_date", *TRADE_COLUMNS)
    assert rows(curation.book_state_by_day(spark, sf001)) == rows(written)
    last = written.where(F.col("state_date") == F.lit(dt.date(2026, 3, 9))).select(*TRADE_COLUMNS)
    assert rows(curation.daily_rollforward(spark, sf001)) == rows(last)


def test_merge_into_book_table_is_atomic_and_idempotent(spark, sf01):
    name = fresh_table_name("book_merge")
    sinks.append_table(tables.trade_book(spark, sf01), name, fresh_dir(spark, name))
    first = rows(curation.merge_into_book(spark, name, tables.trade_staging(spark, sf01)))
    assert first == rows(books.merge_upsert(spark, sf01))
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
    assert rows(curation.merge_into_book(spark, name, tables.trade_staging(spark, sf01))) == first
    assert spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type != location


def test_bucketed_book_merges_without_shuffling_the_book(spark, sf01):
    name = fresh_table_name("book_bucketed")
    sinks.create_bucketed_table(tables.trade_book(spark, sf01), name, fresh_dir(spark, name), 8)
    source = merge.latest_staged(tables.trade_staging(spark, sf01))
    plan = merge.merge(spark.table(name), source)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    got = rows(curation.merge_into_book(spark, name, tables.trade_staging(spark, sf01)))
    assert got == rows(books.merge_upsert(spark, sf01))
    assert sinks.bucket_spec(spark, name) == (8, ["trade_id"])
