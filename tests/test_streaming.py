"""Streaming jobs: final results, restarts from the checkpoint and replayed batches."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os
import tempfile

import duckdb
import pytest

import rules_model
import trade_record_model as model
from helpers import assert_same, duck, duck_rows, norm, row_key, rows
from tradeweave.plans import ingest, reports
from tradeweave.schema import TRADE_COLUMNS
from tradeweave.session import fresh_dir, fresh_table_name
from tradeweave.sources import tables
from tradeweave.sources.tables import table_path
from tradeweave.streaming import jobs, reconcile as sr, runtime

D = dt.date(2026, 3, 9)


def split(source: str, part_of: str, n_parts: int) -> str:
    """Copy a table into ``n_parts`` files (oldest first) by the SQL expression ``part_of``."""
    out = tempfile.mkdtemp(prefix="tradeweave-stream-")
    for i in range(n_parts):
        path = f"{out}/part-{i:03d}.parquet"
        duckdb.sql(f"COPY (SELECT * FROM read_parquet('{source}') WHERE ({part_of}) = {i}) TO '{path}' (FORMAT parquet)")
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    return out


def _drop_last_commit(root: str) -> None:
    commits = sorted(glob.glob(f"{root}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_message_stream_restart_and_replay(spark, sf001):
    src = split(table_path(sf001, "trade_messages"), "CAST(msg_id * 4 // (SELECT max(msg_id) + 1 FROM read_parquet('"
                + table_path(sf001, "trade_messages") + "')) AS INT)", 4)
    root = fresh_dir(spark, "test-msg-stream")
    jobs.ingest_messages(spark, src, root, once=True, max_files=1)
    jobs.ingest_messages(spark, src, root, once=True, max_files=1)
    _drop_last_commit(root)
    got = jobs.ingest_messages(spark, src, root, max_files=1)
    assert rows(got) == rows(tables.trade_messages(spark, sf001))
    assert rows(jobs.ingest_messages(spark, src, root, max_files=1)) == rows(got)


def test_scan_event_stream_and_landing_stream(spark, sf01):
    assert rows(jobs.scan_event_stream(spark, sf01)) == rows(tables.trade_messages(spark, sf01))
    assert rows(jobs.stream_landing_files(spark, sf01)) == rows(ingest.scan_events_jsonl(spark, sf01))


def test_landing_stream_restart(spark, sf001):
    source = table_path(sf001, "landing_lines")
    src = split(source, "CAST(hash(file_name) % 3 AS INT)", 3)
    root = fresh_dir(spark, "test-landing-stream")
    jobs.ingest_landing(spark, src, root, once=True, max_files=1)
    got = jobs.ingest_landing(spark, src, root, max_files=1)
    assert rows(got) == rows(ingest.scan_events_jsonl(spark, sf001))


def test_dedupe_across_batches(spark, sf001):
    source = table_path(sf001, "trade_messages")
    out = tempfile.mkdtemp(prefix="tradeweave-stream-")
    first, second = f"{out}/part-000.parquet", f"{out}/part-001.parquet"
    duckdb.sql(f"COPY (SELECT * FROM read_parquet('{source}')) TO '{first}' (FORMAT parquet)")
    # Redeliveries made up for the test: the last messages arrive again in a later file.
    duckdb.sql(f"COPY (SELECT * FROM read_parquet('{source}') ORDER BY publish_ts DESC LIMIT 25) TO '{second}' (FORMAT parquet)")
    os.utime(first, (1_700_000_000, 1_700_000_000))
    os.utime(second, (1_700_000_100, 1_700_000_100))
    got = jobs.dedupe_messages(spark, out, max_files=1)
    assert rows(got) == rows(tables.trade_messages(spark, sf001).dropDuplicates(["msg_id"]))


def test_dead_letter_stream(spark, sf01):
    assert rows(jobs.stream_quarantine_messages(spark, sf01)) == rows(ingest.quarantine_invalid_messages(spark, sf01))


WINDOW_SQL = "time_bucket(INTERVAL 5 MINUTE, publish_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')"


def test_tumbling_window_counts(spark, sf01):
    sql = f"""SELECT {WINDOW_SQL} AS ws, {WINDOW_SQL} + INTERVAL 5 MINUTE, count(*), count(DISTINCT msg_id),
                     count(DISTINCT key) FROM trade_messages GROUP BY 1"""
    assert_same(rows(jobs.tumbling_window(spark, sf01)), duck_rows(duck(sf01), sql))


def test_portfolio_volume(spark, sf01):
    sql = f"""SELECT {WINDOW_SQL} AS ws, {WINDOW_SQL} + INTERVAL 5 MINUTE, portfolio, count(*), count(DISTINCT trade_id),
                     CAST(sum(CAST(CAST(quantity AS DOUBLE) * price AS DECIMAL(38, 6))) AS DOUBLE)
              FROM trade_events GROUP BY 1, 3"""
    assert_same(rows(jobs.stream_window_portfolio_volume(spark, sf01)), duck_rows(duck(sf01), sql))


def test_approx_distinct_within_five_percent(spark, sf01):
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(
        duck(sf01), f"SELECT {WINDOW_SQL}, count(*), count(DISTINCT trade_id) FROM trade_events GROUP BY 1")}
    got = jobs.approx_distinct_trades_per_window(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        n_rows, n_trades = exact[r.window_start]
        assert r.n_rows == n_rows
        assert abs(r.n_trades_est - n_trades) <= 0.05 * n_trades


def test_heavy_trades_and_quantiles(spark, sf01):
    con = duck(sf01)
    shares = dict(con.execute(
        "SELECT trade_id, count(*) / (SELECT count(*) FROM trade_events) FROM trade_events GROUP BY 1").fetchall())
    got = {r.trade_id: r.est_share for r in reports.approx_heavy_trades(spark, sf01).collect()}
    assert {t for t, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[t] >= 0.009 and abs(shares[t] - e) <= 0.001 for t, e in got.items())
    prices = collections.defaultdict(list)
    for inst, price in con.execute("SELECT instrument, price FROM trade_events").fetchall():
        prices[inst].append(price)
    import math

    for r in reports.approx_price_quantiles(spark, sf01).collect():
        ps = sorted(prices[r.instrument])
        assert r.n == len(ps)
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            target = math.ceil(q * len(ps))
            lo = next(i for i, p in enumerate(ps) if p == v) + 1
            hi = len(ps) - next(i for i, p in enumerate(reversed(ps)) if p == v)
            assert lo - 0.01 * len(ps) <= target <= hi + 0.01 * len(ps)


def _decoded_messages(d):
    out = []
    for msg_id, publish_ts, value in duckdb.sql(
        f"SELECT msg_id, publish_ts, value FROM read_parquet('{d}/trade_messages.parquet')").fetchall():
        reason, rec = model.decode(value.decode("utf-8"))
        if reason is None:
            ts = publish_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
            ws = dt.datetime.fromtimestamp((int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) // 300) * 300,
                                           dt.timezone.utc).replace(tzinfo=None)
            out.append(dict(rec, seq=msg_id, window_start=ws))
    return out


def _stored(spark, d):
    """The last listed snapshot line per trade."""
    lines = sorted((r.asDict() for r in spark.read.parquet(f"{d}/trade_snapshot.parquet").collect()),
                   key=lambda r: r["snap_seq"])
    return {r["trade_id"]: r for r in lines}


def test_windowed_reconcile_matches_model(spark, sf001):
    events = _decoded_messages(sf001)
    stored = _stored(spark, sf001)
    by_window = collections.defaultdict(list)
    for e in events:
        by_window[e["window_start"]].append(e)
    want_valid, want_rej = [], collections.Counter()
    for ws, evs in by_window.items():
        finals, rejected, _ = rules_model.reconcile(evs, stored, D)
        want_valid += [(ws, ws + dt.timedelta(minutes=5)) + tuple(norm(v[c]) for c in TRADE_COLUMNS) for v in finals.values()]
        for e, reason in rejected:
            want_rej[(ws, reason, e["trade_id"])] += 1
    src = split(table_path(sf001, "trade_messages"), "CAST(epoch(publish_ts) // 86400 AS INT) - 20514", 8)
    root = fresh_dir(spark, "test-windowed")
    sr.windowed(spark, src, tables.trade_snapshot(spark, sf001), D, "2026-03-09 12:00:00", root=root,
                once=True, max_files=1)
    _drop_last_commit(root)
    sr.windowed(spark, src, tables.trade_snapshot(spark, sf001), D, "2026-03-09 12:00:00", root=root, max_files=1, finish=True)
    assert rows(sr.windowed_valid(spark, root)) == sorted(want_valid, key=row_key)
    got_rej = collections.Counter((r.window_start, r.reason, r.trade_id) for r in sr.windowed_rejected(spark, root).collect())
    assert got_rej == want_rej


def cut_inside_a_window(spark, source):
    """Two halves of a table of ``publish_ts``, cut in the middle of its fullest window."""
    from pyspark.sql import functions as F

    rows_ = spark.read.parquet(source)
    window = F.window("publish_ts", "5 minutes").start
    fullest = rows_.groupBy(window.alias("w")).agg(F.countDistinct("publish_ts").alias("n"), F.sort_array(F.collect_set("publish_ts")).alias("ts")).orderBy(F.desc("n"), "w").first()
    at = fullest.ts[len(fullest.ts) // 2]
    assert fullest.n > 1
    return rows_.where(F.col("publish_ts") < at), rows_.where(F.col("publish_ts") >= at)


def test_windowed_runs_cut_inside_a_window_equal_one_run(spark, sf001):
    d, stored = "2026-03-09", tables.trade_snapshot(spark, sf001)
    source, root = fresh_dir(spark, "test-resumed-source"), fresh_dir(spark, "test-resumed")
    for part in cut_inside_a_window(spark, table_path(sf001, "trade_messages")):
        part.coalesce(1).write.mode("append").parquet(source)
        sr.windowed(spark, source, stored, d, "2026-03-09 12:00:00", root=root)
    sr.windowed(spark, source, stored, d, "2026-03-09 12:00:00", root=root, finish=True)
    whole = sr.windowed(spark, source, stored, d, "2026-03-09 12:00:00", finish=True)
    assert rows(sr.windowed_valid(spark, root)) == rows(sr.windowed_valid(spark, whole))
    assert rows(sr.windowed_rejected(spark, root)) == rows(sr.windowed_rejected(spark, whole))
    assert runtime.attempts(spark, f"{root}/late") == {}


def test_carried_book_cut_inside_a_window_equals_one_run(spark, sf001):
    book = tables.trade_book(spark, sf001)
    source, root = fresh_dir(spark, "test-carried-source"), fresh_dir(spark, "test-carried")
    for part in cut_inside_a_window(spark, table_path(sf001, "trade_events")):
        part.coalesce(1).write.mode("append").parquet(source)
        sr.carry_state(spark, source, book, D, "2026-03-09 12:00:00", root=root)
    sr.carry_state(spark, source, book, D, "2026-03-09 12:00:00", root=root, finish=True)
    whole = sr.carry_state(spark, source, book, D, "2026-03-09 12:00:00", finish=True)
    assert rows(sr.carry_state_book(spark, root)) == rows(sr.carry_state_book(spark, whole))
    assert rows(sr.carry_state_audit(spark, root)) == rows(sr.carry_state_audit(spark, whole))


def test_running_stream_takes_in_files_as_they_arrive(spark, sf001):
    """A stream that keeps running, is stopped inside a window and then resumed, counts every message once."""
    import threading
    import time

    folder, root = fresh_dir(spark, "test-running-tables"), fresh_dir(spark, "test-running")
    first, second = cut_inside_a_window(spark, table_path(sf001, "trade_messages"))
    first.coalesce(1).write.parquet(f"{folder}/trade_messages.parquet")
    job = threading.Thread(target=jobs.tumbling_window, args=(spark, folder, root), kwargs={"every": "1 second"})
    job.start()
    until = time.time() + 120
    while not runtime.attempts(spark, f"{root}/emitted") and time.time() < until:
        time.sleep(1)
    late_half = second.repartition(2)
    late_half.write.mode("append").parquet(f"{folder}/trade_messages.parquet")
    while len(runtime.attempts(spark, f"{root}/emitted")) < 2 and time.time() < until:
        time.sleep(1)
    for query in spark.streams.active:
        query.stop()
    job.join(60)
    assert not job.is_alive()
    assert rows(jobs.tumbling_window(spark, folder, root, finish=True)) == rows(jobs.tumbling_window(spark, sf001))


def test_half_written_batch_is_not_read(spark, sf001):
    """What a failed attempt left in a batch's folder counts neither before nor after the retry."""
    source, root = table_path(sf001, "trade_messages"), fresh_dir(spark, "test-half")
    left = tables.trade_messages(spark, sf001).limit(100)
    left.write.parquet(f"{root}/out/batch=0/attempt=0123456789ab")
    assert runtime.read_batches(spark, f"{root}/out", left.schema).count() == 0
    assert rows(jobs.ingest_messages(spark, source, root)) == rows(tables.trade_messages(spark, sf001))


def test_streams_append_to_the_same_tables(spark, sf001):
    """Two streams add up in the valid and audit tables; a resumed one adds nothing twice."""
    source, stored = table_path(sf001, "trade_messages"), tables.trade_snapshot(spark, sf001)
    names = {"valid_table": fresh_table_name("valid"), "audit_table": fresh_table_name("audit")}
    roots = [fresh_dir(spark, "test-append") for _ in range(2)]
    for root in (*roots, roots[0]):
        sr.windowed(spark, source, stored, D, "2026-03-09 12:00:00", root=root, finish=True, **names)
    valid, rejected = sr.windowed_valid(spark, roots[0]), sr.windowed_rejected(spark, roots[0])
    assert rows(spark.table(names["valid_table"]).select(*valid.columns)) == rows(valid.unionAll(valid))
    assert rows(spark.table(names["audit_table"]).select(*rejected.columns)) == rows(rejected.unionAll(rejected))


def test_carried_book_does_not_depend_on_files(spark, sf001):
    """Files that cut windows apart, up to 200 seconds out of order, give the book of one file."""
    source = table_path(sf001, "trade_events")
    day = "CAST((epoch(publish_ts) + 150 + hash(ingest_seq) % 200) // 345600 AS INT)"
    first = duckdb.sql(f"SELECT min({day}) FROM read_parquet('{source}')").fetchall()[0][0]
    parts = split(source, f"{day} - {first}", 3)
    book = tables.trade_book(spark, sf001)
    whole = sr.carry_state(spark, source, book, D, "2026-03-09 12:00:00", finish=True)
    apart = sr.carry_state(spark, parts, book, D, "2026-03-09 12:00:00", max_files=1)
    assert len(runtime.attempts(spark, f"{apart}/book")) > 2
    sr.carry_state(spark, parts, book, D, "2026-03-09 12:00:00", root=apart, finish=True)
    assert rows(sr.carry_state_book(spark, apart)) == rows(sr.carry_state_book(spark, whole))
    assert rows(sr.carry_state_audit(spark, apart)) == rows(sr.carry_state_audit(spark, whole))


def test_tumbling_window_resumes(spark, sf001):
    """Windows are counted as they close; a later run adds those of new files."""
    folder, root = fresh_dir(spark, "test-tumbling-tables"), fresh_dir(spark, "test-tumbling")
    early, later = cut_inside_a_window(spark, table_path(sf001, "trade_messages"))
    early.coalesce(1).write.parquet(f"{folder}/trade_messages.parquet")
    n = jobs.tumbling_window(spark, folder, root).count()
    later.coalesce(1).write.mode("append").parquet(f"{folder}/trade_messages.parquet")
    whole = rows(jobs.tumbling_window(spark, sf001))
    assert 0 < n < len(whole)
    assert rows(jobs.tumbling_window(spark, folder, root, finish=True)) == whole


def test_windowed_jobs_agree(spark, sf001):
    valid = rows(sr.stream_reconcile_windows(spark, sf001))
    table_rows = rows(sr.stream_valid_to_table(spark, sf001))
    assert table_rows == sorted((r[2:] for r in valid), key=row_key)
    counts = sr.stream_rejection_counts(spark, sf001)
    by_reason = collections.Counter(r.reason for r in sr.stream_rejected_to_table(spark, sf001).collect())
    assert by_reason == {r[0]: r[1] for r in counts.groupBy("reason").sum("n_rejected").collect()}
    assert counts.agg({"n_rejected": "sum"}).first()[0] > 0


def _carry_model(events, book_rows, d):
    book = {r["trade_id"]: dict(r) for r in book_rows}
    audit = collections.Counter()
    by_window = collections.defaultdict(list)
    for e in events:
        by_window[e["window_start"]].append(e)
    for ws in sorted(by_window):
        stored = {t: r for t, r in book.items() if r["version"] is not None and r["maturity_date"] is not None}
        finals, rejected, _ = rules_model.reconcile(by_window[ws], stored, d)
        for e, reason in rejected:
            audit[(e["seq"], reason)] += 1
        for t, f in finals.items():
            cur = book.get(t)
            if cur is None or (cur["version"] is not None and f["version"] >= cur["version"]):
                book[t] = f
    return book, audit


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_carry_state_matches_sequential_windows(spark, data_root, which):
    d = f"{data_root}/{which}"
    events = []
    for r in spark.read.parquet(f"{d}/trade_events.parquet").collect():
        ts = r.publish_ts
        ws = dt.datetime.fromtimestamp((int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) // 300) * 300,
                                       dt.timezone.utc).replace(tzinfo=None)
        events.append(dict(r.asDict(), seq=r.ingest_seq, window_start=ws))
    book_rows = [r.asDict() for r in spark.read.parquet(f"{d}/trade_book.parquet").collect()]
    want_book, want_audit = _carry_model(events, book_rows, D)
    src = split(table_path(d, "trade_events"), "CAST(epoch(publish_ts) // 86400 AS INT) - 20514", 8)
    root = fresh_dir(spark, "test-carry")
    sr.carry_state(spark, src, tables.trade_book(spark, d), D, "2026-03-09 12:00:00", root=root, once=True)
    _drop_last_commit(root)
    sr.carry_state(spark, src, tables.trade_book(spark, d), D, "2026-03-09 12:00:00", root=root, finish=True)
    got = rows(sr.carry_state_book(spark, root))
    assert got == sorted((tuple(norm(v[c]) for c in TRADE_COLUMNS) for v in want_book.values()), key=row_key)
    trade_of = {e["seq"]: e["trade_id"] for e in events}
    got_audit = collections.Counter((r.payload.trade_id, r.reason) for r in sr.carry_state_audit(spark, root).collect())
    want = collections.Counter()
    for (seq, reason), n in want_audit.items():
        want[(trade_of[seq], reason)] += n
    assert got_audit == want


def test_event_time_windows_match_batch_reconciliation(spark, sf001):
    from pyspark.sql import functions as F

    from tradeweave.operators import reconcile as rc

    got = sr.event_time_stream_reconcile(spark, sf001)
    events = tables.trade_events(spark, sf001).withColumn("window_start", F.window("updated_at", "300 seconds").start)
    keys = ["window_start", "trade_id"]
    tagged = rc.tag_events(events, "ingest_seq", extra=["window_start"])
    groups = events.select(*keys).distinct()
    seeds = rc.tag_stored(groups.join(rc.latest_stored(tables.trade_snapshot(spark, sf001)), "trade_id"), None,
                          extra=["window_start"])
    want = rc.settle(tagged.unionByName(seeds), keys=keys, process_date=D)
    assert rows(got.drop("window_end")) == rows(want)


def test_broker_frames_map_onto_messages(spark, sf001):
    from pyspark.sql import functions as F

    from tradeweave.sources import messages
    from tradeweave.streaming import runtime

    # A frame shaped like a broker subscription, built from the message table for the test.
    broker = tables.trade_messages(spark, sf001).select(
        F.col("key").cast("binary").alias("key"), "value", F.lit("trades").alias("topic"),
        F.lit(0).alias("partition"), F.col("msg_id").alias("offset"), F.col("publish_ts").alias("timestamp"),
    )
    mapped = runtime.as_messages(broker)
    assert rows(mapped) == rows(tables.trade_messages(spark, sf001))
    assert rows(messages.normalize(mapped)) == rows(ingest.normalize_trades(spark, sf001))


def test_windowed_drops_rows_for_emitted_windows(spark, sf001):
    """A message arriving after its window was emitted is dropped, as late data."""
    source = table_path(sf001, "trade_messages")
    out = tempfile.mkdtemp(prefix="tradeweave-stream-")
    first, second = f"{out}/part-000.parquet", f"{out}/part-001.parquet"
    duckdb.sql(f"COPY (SELECT * FROM read_parquet('{source}')) TO '{first}' (FORMAT parquet)")
    # A made-up late message for a trade nobody else sends, in the stream's first window.
    duckdb.sql(f"""COPY (SELECT 999999999 AS msg_id, min(publish_ts) AS publish_ts, 'TLATE' AS key,
                      encode('{{"trade_id":"TLATE","portfolio":"FX-EMEA","counterparty":"NORDBANK","instrument":"FXFWD",'
                             || '"quantity":1,"price":1.0,"version":1,"trade_date":"2026-03-01",'
                             || '"maturity_date":"2027-01-01","updated_at":"2026-03-02T00:00:00Z"}}') AS value
                   FROM read_parquet('{source}')) TO '{second}' (FORMAT parquet)""")
    os.utime(first, (1_700_000_000, 1_700_000_000))
    os.utime(second, (1_700_000_100, 1_700_000_100))
    root = fresh_dir(spark, "test-late")
    sr.windowed(spark, out, tables.trade_snapshot(spark, sf001), D, "2026-03-09 12:00:00", root=root, max_files=1, finish=True)
    valid = sr.windowed_valid(spark, root)
    assert valid.where("trade_id = 'TLATE'").count() == 0
    assert rows(valid) == rows(sr.stream_reconcile_windows(spark, sf001))
    late = runtime.read_batches(spark, f"{root}/late", valid.schema)
    assert [r.trade_id for r in late.collect()] == ["TLATE"]
