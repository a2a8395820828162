"""What jobs keep, sort and send must stay small in every task."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tradeweave.operators import merge
from tradeweave.plans import catch_up, compare, ingest
from tradeweave.schema import EVENT_SCHEMA, TRADE_SCHEMA
from tradeweave.sources import files
from tradeweave.streaming import broker, jobs, reconcile

AT = dt.datetime(2026, 3, 3, 10)
SENT = {"trade_id": "A", "portfolio": "FX", "counterparty": "C", "instrument": "BOND", "quantity": 5, "price": 1.5, "version": 1,
        "trade_date": "2026-03-01", "maturity_date": "2026-09-01", "updated_at": "2026-03-03T10:00:00Z"}


def trade(trade_id="A", version=1, maturity=dt.date(2026, 9, 1), at=AT):
    return (trade_id, "FX", "C", "BOND", 5, 1.5, version, dt.date(2026, 3, 1), maturity, at, "VALID")


def fields():
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRADE_SCHEMA)


def event(seq, published, **changes):
    values = dict(zip(TRADE_SCHEMA.fieldNames(), trade(**changes))) | {"ingest_seq": seq, "publish_ts": published}
    return tuple(values[c] for c in EVENT_SCHEMA.fieldNames())


@pytest.fixture
def small_tables(spark, tmp_path):
    """One valid and one invalid message, and stored trades."""
    values = [json.dumps(SENT).encode(), b"{made up for the test"]
    spark.createDataFrame([(i, AT, "A", v) for i, v in enumerate(values)], "msg_id long, publish_ts timestamp, key string, value binary").write.parquet(f"{tmp_path}/trade_messages.parquet")
    spark.createDataFrame([(0, i, AT, "A", v) for i, v in enumerate(values)], broker.LOG_SCHEMA).write.parquet(f"{tmp_path}/broker_log.parquet")
    book = spark.createDataFrame([trade()], TRADE_SCHEMA)
    book.write.parquet(f"{tmp_path}/trade_book.parquet")
    book.selectExpr("1L AS snap_seq", "*").write.parquet(f"{tmp_path}/trade_snapshot.parquet")
    return str(tmp_path)


JOBS = [
    ingest.normalize_trades,
    ingest.quarantine_invalid_messages,
    jobs.stream_quarantine_messages,
    reconcile.stream_reconcile_windows,
    reconcile.stream_rejected_to_table,
    reconcile.stream_rejection_counts,
    reconcile.stream_valid_to_table,
    broker.stream_broker_log_to_book,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_rows_kept_for_two_outputs_hold_no_text_of_valid_trades(spark, small_tables, monkeypatch, job):
    kept, frame = [], type(spark.range(1))
    persist = frame.persist

    def keep(self, *level):
        if "reason" in self.columns:
            kept.append((self.columns, self.where("reason IS NULL").select("value_text").collect()))
        return persist(self, *level)

    monkeypatch.setattr(frame, "persist", keep)
    job(spark, small_tables).collect()
    assert kept
    for columns, texts in kept:
        assert not {"value", "_trimmed"} & set(columns)
        assert [r.value_text for r in texts] == [None]


DEALT_OUT = [
    ingest.quarantine_invalid_messages,
    reconcile.stream_rejected_to_table,
    reconcile.stream_rejection_counts,
    reconcile.stream_valid_to_table,
]


@pytest.fixture
def many_splits(spark):
    """Files are cut into splits of 1 KB."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize("job", DEALT_OUT, ids=lambda job: job.__name__)
def test_messages_of_one_row_group_are_decoded_by_many_tasks(spark, tmp_path, monkeypatch, many_splits, job):
    sent = [(i, AT, f"T{i}", json.dumps(SENT | {"trade_id": f"T{i}"}).encode()) for i in range(1000)]
    messages = spark.createDataFrame(sent, "msg_id long, publish_ts timestamp, key string, value binary")
    messages.coalesce(1).write.parquet(f"{tmp_path}/trade_messages.parquet")
    spark.createDataFrame([(1, *trade())], f"snap_seq long, {fields()}").write.parquet(f"{tmp_path}/trade_snapshot.parquet")
    scan = spark.read.parquet(f"{tmp_path}/trade_messages.parquet")
    assert scan.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert scan.select(F.spark_partition_id()).distinct().count() == 1
    kept, frame = [], type(spark.range(1))
    persist = frame.persist

    def keep(self, *level):
        if "value_text" in self.columns:
            kept.append([r["count"] for r in self.groupBy(F.spark_partition_id()).count().collect()])
        return persist(self, *level)

    monkeypatch.setattr(frame, "persist", keep)
    job(spark, str(tmp_path)).collect()
    assert kept
    for rows in kept:
        assert sum(rows) == 1000
        assert max(rows) < 500


def test_staged_rows_are_dealt_out_before_they_are_sorted(spark, tmp_path):
    rows = [(run, AT, *trade(version=version)) for run, version in ((1, 2), (2, 3), (3, None))]
    spark.createDataFrame(rows, f"run_id long, loaded_at timestamp, {fields()}").write.parquet(f"{tmp_path}/staged")
    latest = merge.latest_staged(spark.read.parquet(f"{tmp_path}/staged"))
    assert [(r.run_id, r.version) for r in latest.collect()] == [(2, 3)]
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange") if "Exchange" in plan else plan.index("Repartition"):]


def test_restated_days_are_spread_out_after_the_comparison(spark):
    events = spark.createDataFrame(
        [event(1, dt.datetime(2026, 3, 5, 1), version=2, at=dt.datetime(2026, 3, 4, 23)), event(2, AT, trade_id="B")], EVENT_SCHEMA
    )
    found = compare.restated_days(events, spark.createDataFrame([trade("A", 1, at=dt.datetime(2026, 3, 1))], TRADE_SCHEMA))
    assert [(str(r.business_date), r.trade_id, r.published_version, r.version) for r in found.collect()] == [("2026-03-04", "A", 1, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join FullOuter")
    assert "Generate explode" not in plan[plan.index("Join FullOuter"):]


def test_later_runs_read_the_exported_book_as_typed_trades(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "read_landed_files", lambda *a, **b: pytest.fail("the lines of an export need no numbers"))
    lines = [(f"landing/events/dt=2026-03-0{d}/hr=00/b.jsonl", 1, json.dumps(SENT | {"trade_id": t, "version": d})) for d, t in ((3, "A"), (4, "B"), (5, "A"))]
    schema = "file_name string, line_no long, line string"
    stored = spark.createDataFrame([("landing/snapshot/b.jsonl", 1, json.dumps(SENT | {"trade_id": "C"}))], schema)
    book = catch_up.catch_up(spark, spark.createDataFrame(lines, schema), stored, f"{tmp_path}/book")
    assert sorted((r.trade_id, r.version) for r in book.collect()) == [("A", 5), ("B", 4), ("C", 1)]
