"""The book in parts and its change feed, against merging one staging run after another."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import norm, row_key, rows
from tradeweave.operators import merge
from tradeweave.plans import curation
from tradeweave.schema import TRADE_COLUMNS, TRADE_SCHEMA
from tradeweave.session import fresh_dir
from tradeweave.sources import parted_book, tables

DAY = dt.date(2026, 3, 1)


def feed_in_turn(book, staging):
    """Changes of a plain walk over the runs, and the book after it."""
    held = {r["trade_id"]: tuple(norm(r[c]) for c in TRADE_COLUMNS) for r in book}
    version, changes = TRADE_COLUMNS.index("version"), []
    for r in sorted(staging, key=lambda r: r["run_id"]):
        new, old = tuple(norm(r[c]) for c in TRADE_COLUMNS), held.get(r["trade_id"])
        if old is not None and (old[version] is None or new[version] is None or new[version] < old[version]):
            continue
        if new != old:
            changes.append((r["run_id"], "UPDATE" if old else "INSERT", old and old[version], *new))
        held[r["trade_id"]] = new
    return sorted(changes, key=row_key), sorted(held.values(), key=row_key)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_feed_equals_merging_run_after_run(spark, data_root, which):
    tables_dir, root = f"{data_root}/{which}", fresh_dir(spark, "test-parted-book")
    book, staging = tables.trade_book(spark, tables_dir), tables.trade_staging(spark, tables_dir)
    changes, final = feed_in_turn(book.collect(), staging.collect())
    assert rows(curation.book_change_feed(spark, tables_dir, root)) == changes
    assert rows(parted_book.read(spark, root)) == final == rows(merge.merge_runs_in_order(book, staging))
    # Submitted again, the runs change neither book nor feed.
    assert parted_book.merge_runs(spark, root, staging) == []
    assert rows(parted_book.read_changes(spark, root)) == changes


def trade(trade_id, version, portfolio="A"):
    return (trade_id, portfolio, None, "BOND", 1, 1.0, version, DAY, DAY, dt.datetime(2026, 3, 1), "VALID")


def staged(spark, *rows_):
    return spark.createDataFrame([(run, *t) for run, t in rows_], "run_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRADE_SCHEMA))


def test_a_merge_writes_only_the_parts_it_changes(spark):
    root = fresh_dir(spark, "test-parted-book")
    parted_book.create(spark.createDataFrame([trade(f"T{i}", 2) for i in range(40)] + [trade("open", None)], TRADE_SCHEMA), root, parts=8)
    before = parted_book._state(spark, root)["where"]
    opened = parted_book.read(spark, root)

    # T1 changes; T2 is equal, T3 too old, and nothing replaces a row without a version.
    first = staged(spark, (1, trade("T1", 2, "B")), (1, trade("T2", 2)), (1, trade("T3", 1, "B")), (1, trade("open", 9)))
    written = parted_book.merge_runs(spark, root, first)
    after = parted_book._state(spark, root)["where"]
    assert len(written) == 1 and [p for p in before if before[p] != after[p]] == [str(written[0])]
    assert [r[:5] for r in rows(parted_book.read_changes(spark, root))] == [(1, "UPDATE", 2, "T1", "B")]
    # A reader that opened the book before the merge still sees all of the old one.
    assert {r.portfolio for r in opened.collect()} == {"A"}

    # The next run comes together with the one merged before.
    second = first.unionByName(staged(spark, (2, trade("new", None)), (2, trade("new", None)), (3, trade("new", 5))))
    parted_book.merge_runs(spark, root, second)
    assert [r[:4] for r in rows(parted_book.read_changes(spark, root, after_run=1))] == [(2, "INSERT", None, "new")]
    assert parted_book.read(spark, root).count() == 42


def test_a_failed_merge_leaves_book_and_feed(spark, monkeypatch):
    root = fresh_dir(spark, "test-parted-book")
    parted_book.create(spark.createDataFrame([], TRADE_SCHEMA), root, parts=2)
    run = staged(spark, (1, trade("T1", 1)))

    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patched:
        patched.setattr(parted_book.sinks, "point_to", fail)
        with pytest.raises(OSError):
            parted_book.merge_runs(spark, root, run)
    assert parted_book.read(spark, root).count() == parted_book.read_changes(spark, root).count() == 0
    assert len(parted_book.merge_runs(spark, root, run)) == 1
    assert parted_book.read(spark, root).count() == parted_book.read_changes(spark, root).count() == 1
