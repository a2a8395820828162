"""Landed JSON-lines files read from storage: exact line numbers, batch job and file stream."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import row_key, rows
from tradeweave.plans import outputs
from tradeweave.session import fresh_dir, fresh_table_name
from tradeweave.sources import files, landing, sinks
from tradeweave.streaming import jobs

D = "2026-03-09"
BOM = "﻿"


@pytest.fixture(scope="module")
def landed(sf001):
    """The landed lines written out as files under a fresh folder (a copy made for the test)."""
    root = tempfile.mkdtemp(prefix="tradeweave-landed-")
    lines = duckdb.sql(
        f"SELECT file_name, line_no, line FROM read_parquet('{sf001}/landing_lines.parquet') ORDER BY 1, 2"
    ).fetchall()
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, []).append(line)
    for i, (f, ls) in enumerate(sorted(by_file.items())):
        path = os.path.join(root, f)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(ls) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    # The line reader drops a byte-order mark at the start of a file.
    expected = [(f, n, line[1:] if n == 1 and line.startswith(BOM) else line) for f, n, line in lines]
    return root, expected


def _expected_frame(spark, expected):
    return spark.createDataFrame(expected, "file_name string, line_no long, line string")


def test_line_numbers_are_exact(spark, landed):
    root, expected = landed
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = files.read_landed_files(spark, f"file://{root}", root=f"file:{root}")
        assert rows(got) == sorted(expected, key=row_key)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_batch_job_over_any_paths(spark, landed):
    root, expected = landed
    table = fresh_table_name("bad_lines")
    lines = _expected_frame(spark, expected)
    parts = [lines.where(F.col("file_name").startswith(p)) for p in (landing.EVENTS_PREFIX, landing.SNAPSHOT_PREFIX)]
    want = rows(outputs.run_batch(spark, *parts, D))
    got = outputs.reconcile_files(spark, f"{root}/landing/events", f"{root}/landing/snapshot", D, quarantine_table=table)
    assert rows(got) == want
    assert rows(spark.table(table).select("line", "reason")) == rows(landing.quarantine(parts[0].unionByName(parts[1])).select("line", "reason"))


def test_published_book_feeds_the_next_run(spark, landed):
    """A second run over the same events changes nothing: each trade's last version is already stored."""
    root, _ = landed
    book = fresh_dir(spark, "published-book")
    first = rows(outputs.reconcile_files(spark, f"{root}/landing/events", process_date=D, valid_folder=book))
    again = outputs.reconcile_files(spark, f"{root}/landing/events", sinks.current_version(spark, book), D)
    assert first and rows(again) == first


def test_file_stream_restart(spark, landed):
    root, expected = landed
    out = tempfile.mkdtemp(prefix="tradeweave-landed-out-")
    source = f"file://{root}/landing/events"
    jobs.ingest_landed_files(spark, source, root=f"file:{root}", out=out, once=True, max_files=5)
    got = jobs.ingest_landed_files(spark, source, root=f"file:{root}", out=out, max_files=5)
    assert rows(got) == rows(landing.events(_expected_frame(spark, expected)))
