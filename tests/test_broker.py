"""The book from a partitioned broker log against a walk over its windows, record by record."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

import trade_record_model as model
from helpers import norm, row_key, rows
from test_streaming import D, _carry_model, _drop_last_commit
from tradeweave.schema import TRADE_COLUMNS
from tradeweave.session import fresh_dir, fresh_table_name
from tradeweave.sources import tables
from tradeweave.streaming import broker, runtime
from tradeweave.streaming.reconcile import carry_state_audit, carry_state_book


def plain_run(log, book_rows):
    """Book, rejections by record, and dead letters, with every record taken once."""
    records = {(r.partition_id, r.log_offset): r for r in log}
    events, dead = [], set()
    for name, r in records.items():
        reason, trade = model.decode(r.value.decode("utf-8"))
        if reason:
            dead.add(name)
            continue
        seconds = int(r.publish_ts.replace(tzinfo=dt.timezone.utc).timestamp())
        events.append(dict(trade, seq=(r.publish_ts, *name), window_start=seconds // 300))
    book, rejected = _carry_model(events, book_rows, D)
    trade_of = {e["seq"]: e["trade_id"] for e in events}
    by_trade = collections.Counter()
    for (seq, reason), n in rejected.items():
        by_trade[trade_of[seq], reason] += n
    return sorted((tuple(norm(v[c]) for c in TRADE_COLUMNS) for v in book.values()), key=row_key), by_trade, dead


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_book_survives_redelivery_and_restarts(spark, data_root, which):
    """The log arrives in parts cut inside windows; one part is delivered again and one micro-batch repeated."""
    tables_dir = f"{data_root}/{which}"
    log = spark.read.parquet(f"{tables_dir}/broker_log.parquet")
    book = tables.trade_book(spark, tables_dir)
    want_book, want_rejected, want_dead = plain_run(log.collect(), [r.asDict() for r in book.collect()])
    source, root, table = fresh_dir(spark, "test-log"), fresh_dir(spark, "test-broker"), fresh_table_name("audit")
    partitions = log.select("partition_id").distinct().count()

    def run(**options):
        broker.broker_to_book(spark, source, book, partitions, D, "2026-03-09 12:00:00", root=root, audit_table=table, **options)

    cut = F.lit("2026-03-05 11:02:30").cast("timestamp")
    earlier = log.where(F.col("publish_ts") < cut)
    earlier.coalesce(1).write.parquet(source)
    run()
    _drop_last_commit(root)
    again = earlier.where(F.col("publish_ts") >= F.lit("2026-03-05").cast("timestamp"))
    log.where(F.col("publish_ts") >= cut).unionByName(again).coalesce(1).write.mode("append").parquet(source)
    run(finish=True)

    assert rows(carry_state_book(spark, root)) == want_book
    found = collections.Counter((r.trade_id, r.reason) for r in carry_state_audit(spark, root).collect())
    assert found == want_rejected
    assert collections.Counter((r.trade_id, r.reason) for r in spark.table(table).collect()) == want_rejected
    letters = [(r.partition_id, r.log_offset) for r in runtime.read_batches(spark, f"{root}/dead_letter", broker.DEAD_LETTER_SCHEMA).collect()]
    assert sorted(letters) == sorted(want_dead)
    assert runtime.attempts(spark, f"{root}/late") == {}


def test_subscription_maps_onto_records(spark, sf001):
    log = spark.read.parquet(f"{sf001}/broker_log.parquet")
    # A frame shaped like a broker subscription, built from the log for the test.
    sent = log.select(F.col("key").cast("binary").alias("key"), "value", F.lit("trades").alias("topic"), F.col("partition_id").cast("int").alias("partition"),
                      F.col("log_offset").alias("offset"), F.col("publish_ts").alias("timestamp"))
    assert rows(broker.as_records(sent)) == rows(log.select(*broker.LOG_SCHEMA.fieldNames()))
