"""Message and landed-line decoding against a plain-Python statement of the record rules."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import duckdb
import pytest

import trade_record_model as model
from tradeweave.plans import ingest, outputs

TRADE_KEYS = model.MANDATORY + ["status"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.exists(path):
        pytest.skip(f"{path} missing")
    return path


def _messages(tables_dir):
    return duckdb.sql(
        f"SELECT msg_id, publish_ts, key, value FROM read_parquet('{tables_dir}/trade_messages.parquet')"
    ).fetchall()


def _lines(tables_dir):
    return duckdb.sql(
        f"SELECT file_name, line_no, line FROM read_parquet('{tables_dir}/landing_lines.parquet')"
    ).fetchall()


def _utc(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v is not None and v.tzinfo else v


def test_messages_split_into_valid_and_dead_letter(spark, tables_dir):
    valid, dead = collections.Counter(), collections.Counter()
    for msg_id, _, _, value in _messages(tables_dir):
        reason, rec = model.decode(value.decode("utf-8"))
        if reason:
            dead[(msg_id, reason)] += 1
        else:
            valid[(msg_id,) + tuple(rec[k] for k in TRADE_KEYS)] += 1
    got_dead = collections.Counter((r.msg_id, r.reason) for r in ingest.quarantine_invalid_messages(spark, tables_dir).collect())
    got_valid = collections.Counter(
        (r.msg_id,) + tuple(r[k] for k in TRADE_KEYS) for r in ingest.normalize_trades(spark, tables_dir).collect()
    )
    assert got_dead == dead
    assert got_valid == valid
    assert sum(got_dead.values()) + sum(got_valid.values()) == len(_messages(tables_dir))


def test_decode_messages_raw_text(spark, tables_dir):
    want = collections.Counter()
    for msg_id, _, _, value in _messages(tables_dir):
        obj = model.parse_object(value.decode("utf-8"))
        ok = obj is not None
        fields = []
        for k in TRADE_KEYS:
            v = obj.get(k) if ok else None
            if v is None:
                fields.append(None)
            elif isinstance(v, str):
                fields.append(v)
            elif isinstance(v, bool):
                fields.append("true" if v else "false")
            else:
                fields.append(json.dumps(v, separators=(",", ":")))
        want[(msg_id, ok, *fields)] += 1
    got = collections.Counter(
        (r.msg_id, r.parse_ok, *[r[k] for k in TRADE_KEYS]) for r in ingest.decode_messages(spark, tables_dir).collect()
    )
    assert got == want


def test_parse_trade_dates(spark, tables_dir):
    want = collections.Counter()
    for msg_id, _, _, value in _messages(tables_dir):
        obj = model.parse_object(value.decode("utf-8"))
        if obj is None:
            continue
        want[(msg_id, model._date(obj.get("trade_date")), model._date(obj.get("maturity_date")),
              model._ts(obj.get("updated_at")))] += 1
    got = collections.Counter(tuple(r) for r in ingest.parse_trade_dates(spark, tables_dir).collect())
    assert got == want


def test_unknown_keys_mismatch_and_numeric_ids(spark, tables_dir):
    unknown = {}
    mismatch, numeric = collections.Counter(), collections.Counter()
    stored = {r[0] for r in duckdb.sql(f"SELECT trade_id FROM read_parquet('{tables_dir}/trade_snapshot.parquet')").fetchall()}
    for msg_id, ts, key, value in _messages(tables_dir):
        text = value.decode("utf-8")
        obj = model.parse_object(text)
        if obj is None:
            continue
        for k in obj:
            if k not in TRADE_KEYS:
                n, lo, hi = unknown.get(k, (0, ts, ts))
                unknown[k] = (n + 1, min(lo, ts), max(hi, ts))
        reason, rec = model.decode(text)
        if reason:
            continue
        if key is None or key != rec["trade_id"]:
            mismatch[(msg_id, _utc(ts), key, rec["trade_id"])] += 1
        if isinstance(obj["trade_id"], int) and not isinstance(obj["trade_id"], bool):
            numeric[(msg_id, rec["trade_id"], rec["trade_id"] in stored)] += 1
    got = {r.key_name: (r.n_messages, r.first_seen, r.last_seen) for r in ingest.unknown_json_keys(spark, tables_dir).collect()}
    assert got == {k: (n, _utc(lo), _utc(hi)) for k, (n, lo, hi) in unknown.items()}
    assert collections.Counter(tuple(r) for r in ingest.message_key_mismatch(spark, tables_dir).collect()) == mismatch
    assert collections.Counter(tuple(r) for r in ingest.numeric_trade_ids(spark, tables_dir).collect()) == numeric


def test_landed_lines(spark, tables_dir):
    events, snaps, bad, per_file = set(), set(), set(), collections.defaultdict(collections.Counter)
    for f, n, line in _lines(tables_dir):
        stats = per_file[f]
        stats["n_lines"] += 1
        if line.strip(model.WS) == "":
            stats["n_blank"] += 1
            continue
        reason, rec = model.decode(line)
        if reason:
            bad.add((f, n, line, reason))
            stats["n_invalid"] += 1
            stats[{"BAD_JSON": "n_bad_json", "MISSING_FIELD": "n_missing_field", "BAD_VALUE": "n_bad_value"}[reason]] += 1
            continue
        stats["n_valid"] += 1
        row = (f, n) + tuple(rec[k] for k in TRADE_KEYS)
        if f.startswith("landing/events/"):
            events.add(row)
        elif f.startswith("landing/snapshot/"):
            snaps.add(row)
    assert {tuple(r) for r in ingest.scan_events_jsonl(spark, tables_dir).collect()} == events
    assert {tuple(r) for r in ingest.scan_snapshot_jsonl(spark, tables_dir).collect()} == snaps
    assert {tuple(r) for r in ingest.quarantine_invalid_lines(spark, tables_dir).collect()} == bad
    cols = ["n_lines", "n_blank", "n_valid", "n_invalid", "n_bad_json", "n_missing_field", "n_bad_value"]
    got = {r.file_name: tuple(r[c] for c in cols) for r in ingest.validate_landing_files(spark, tables_dir).collect()}
    assert got == {f: tuple(s[c] for c in cols) for f, s in per_file.items()}


def test_encoded_json_decodes_back(spark, tables_dir):
    snap = {r.snap_seq: r for r in spark.read.parquet(f"{tables_dir}/trade_snapshot.parquet").collect()}
    for r in ingest.encode_json(spark, tables_dir).collect():
        reason, rec = model.decode(r.json)
        src = snap[r.snap_seq]
        assert reason is None, r.json
        expected = {k: src[k] for k in TRADE_KEYS}
        expected["status"] = expected["status"] if expected["status"] is not None else "VALID"
        assert rec == expected


def test_keyed_messages_decode_back(spark, tables_dir):
    events = collections.Counter()
    for r in spark.read.parquet(f"{tables_dir}/trade_events.parquet").collect():
        rec = {k: r[k] for k in TRADE_KEYS}
        rec["status"] = rec["status"] if rec["status"] is not None else "VALID"
        events[(r.trade_id, tuple(rec.values()))] += 1
    got = collections.Counter()
    for r in outputs.sink_keyed_messages(spark, tables_dir).collect():
        reason, rec = model.decode(r.value)
        assert reason is None
        got[(r.key, tuple(rec.values()))] += 1
    assert got == events


def test_counterparty_variants(spark, tables_dir):
    from tradeweave.plans import reports

    raw = collections.defaultdict(collections.Counter)
    for (cp,) in duckdb.sql(f"SELECT counterparty FROM read_parquet('{tables_dir}/trade_events.parquet')").fetchall():
        raw[cp.strip().upper()][cp] += 1
    want = {n: (len(v), sum(v.values())) for n, v in raw.items() if len(v) > 1}
    got = {r.norm_name: (r.n_variants, r.n_events) for r in reports.counterparty_variants(spark, tables_dir).collect()}
    assert got == want
