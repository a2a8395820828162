"""Exact substring deduplication across documents by difference-cover anchors.

A passage that two documents share may start anywhere in either. Positions are
taken from a difference cover of a small period: for any two starts there is a
shift below the period that puts both on the cover. Hashing short anchors at
cover positions alone (three of seven) is thus enough for every long match to
share one anchor. Shared anchors are then extended to stretches of windows that each
hold one. Their content decides where stretches are cut, so edited copies of a text
have most of them in common. Equal stretches are compared as one, and only unlike
ones window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeweave.llm.tables import read, stored
from tradeweave.llm.texts import as_bytes, map_texts, slices
from tradeweave.llm.words import hash_windows, hash_words, spread_docs

WINDOW_WORDS = 13
PERIOD = 7
#: Every difference modulo the period is a difference of two of these.
COVER = (0, 1, 3)
#: Bits in a filter for each hash that it holds, and its least and largest size. Filters
#: go to all executors. One that can't grow any more lets more windows through to the
#: comparison, never fewer.
BITS_PER_HASH, LEAST_BITS, MOST_BITS = 32, 1 << 20, 1 << 30
#: A hash sets the bits that it names after dropping so many of its own.
PROBES = (0, 18)
#: Windows that a stretch holds on average, and at most.
MEAN_STRETCH, MOST_STRETCH = 32, 4096
#: Stretches that a task remembers, so as to list the windows of each only once.
REMEMBERED = 200_000


def _hashed(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word starts, ends and hashes of each text."""
    starts, ends, hashes = hash_words(b"\n".join(texts))
    counts = spread_docs(starts, [len(t) for t in texts])
    at = offset = 0
    for text, n in zip(texts, counts):
        yield starts[at : at + n] - offset, ends[at : at + n] - offset, hashes[at : at + n]
        at, offset = at + n, offset + len(text) + 1


def _anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the cover and the 48-bit hashes of the anchors there.

    Equal hashes of unlike anchors only bring windows to a needless comparison.
    """
    anchors = hash_windows(hashes, window - PERIOD + 1, seed=2)
    at = (np.arange(0, len(anchors), PERIOD)[:, None] + np.array(COVER)).ravel()
    at = at[at < len(anchors)]
    return at, anchors[at] >> np.uint64(16)


def _shared_anchors(rows: DataFrame, window: int) -> DataFrame:
    """Hashes of the anchors that stand in more than one text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, column in slices(batch, batch.column(0)):
                found = [np.unique(_anchors(h, window)[1]) for _, _, h in _hashed(as_bytes(column))]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["hash"])

    return _repeated(rows.select("text").mapInArrow(run, "hash long"))


def _repeated(hashes: DataFrame) -> DataFrame:
    return hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """Bitmap of the column ``hash``, combined on the executors."""
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_HASH * hashes.count()).bit_length()))
    slots = hashes.select(F.explode(F.array(*(F.pmod(F.shiftright("hash", drop), F.lit(bits)) for drop in PROBES))).alias("slot"))
    slot = F.col("slot")
    words = slots.groupBy((slot / 64).cast("int").alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))).alias("set"))
    bitmap = np.zeros(bits // 64, dtype=np.int64)
    found = words.toArrow()
    bitmap[found["word"].to_numpy()] = found["set"].to_numpy()
    return bitmap.view(np.uint64)


def _passes(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """True for each hash that the filter may hold; its size is a power of two."""
    found = np.ones(len(hashes), dtype=bool)
    for drop in PROBES:
        slot = (hashes >> np.uint64(drop)) & np.uint64(len(bitmap) * 64 - 1)
        found &= (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
    return found


def _near_anchors(hashes: np.ndarray, window: int, bitmap: np.ndarray) -> np.ndarray:
    """True for each window that holds an anchor of the filter."""
    at, anchors = _anchors(hashes, window)
    at = at[_passes(anchors, bitmap)]
    n = len(hashes) - window + 1
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, np.maximum(at - PERIOD + 1, 0), 1)
    np.add.at(steps, np.minimum(at + 1, n), -1)
    return np.cumsum(steps[:n]) > 0


def _stretches(rows: DataFrame, window: int, anchors: Broadcast) -> DataFrame:
    """Stretches of each text's windows with a shared anchor, named by their content.

    ``windows`` and ``checks`` are null if the task listed the same stretch before.
    """
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            for part, column in slices(batch, batch.column(2)):
                owners, starts, sizes, names, contents, checks = [], [], [], [], [], []
                for i, (_, _, hashes) in enumerate(_hashed(as_bytes(column))):
                    if len(hashes) < window:
                        continue
                    near = _near_anchors(hashes, window, anchors.value)
                    content, check = hash_windows(hashes, window, seed=3).view(np.int64), (hash_windows(hashes, window, seed=4) >> np.uint64(33)).astype(np.int32)
                    begins = near & ((content % MEAN_STRETCH == 0) | ~np.append(False, near[:-1]))
                    ends = np.flatnonzero(near & np.append(begins[1:] | ~near[1:], True)) + 1
                    for first, end in zip(np.flatnonzero(begins).tolist(), ends.tolist()):
                        for at in range(first, end, MOST_STRETCH):
                            cut = slice(at, min(at + MOST_STRETCH, end))
                            name = hashlib.md5(content[cut].tobytes() + check[cut].tobytes()).digest()
                            owners.append(i)
                            starts.append(at)
                            sizes.append(cut.stop - at)
                            names.append(name)
                            contents.append(None if name in seen else content[cut])
                            checks.append(None if name in seen else check[cut])
                            seen.add(name)
                    if len(seen) > REMEMBERED:
                        seen.clear()
                held = part.take(pa.array(owners, pa.int64()))
                yield pa.RecordBatch.from_arrays([held.column(0), held.column(1), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32()), pa.array(names, pa.binary()), pa.array(contents, pa.list_(pa.int64())), pa.array(checks, pa.list_(pa.int32()))], names=["key", "text_id", "start", "n", "stretch", "windows", "checks"])

    return rows.mapInArrow(run, f"key {kind}, text_id long, start int, n int, stretch binary, windows array<long>, checks array<int>")


def _explode_repeated(stretches: DataFrame, windows: Broadcast) -> DataFrame:
    """One row for each window of the stretches that the filter may hold."""
    kind = stretches.schema["first"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            window, check = (pc.list_flatten(batch.column(name)) for name in ("windows", "checks"))
            row = pc.list_parent_indices(batch.column("windows")).to_numpy()
            place = np.arange(len(row)) - np.searchsorted(row, row)
            chosen = np.flatnonzero(_passes(window.to_numpy().view(np.uint64), windows.value))
            columns = [batch.column("stretch").take(pa.array(row[chosen])), batch.column("first").take(pa.array(row[chosen])), pa.array(place[chosen].astype(np.int32)), window.take(pa.array(chosen)), check.take(pa.array(chosen))]
            yield pa.RecordBatch.from_arrays(columns, names=["stretch", "first", "at", "window", "check"])

    return stretches.mapInArrow(run, f"stretch binary, first {kind}, at int, window long, check int")


def repeated_stretches(rows: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where the windows of each text start that also stand in a text with a smaller key.

    ``rows`` has ``key``, ``text_id`` (tells apart texts of one key) and ``text``. The
    result has ``key``, ``text_id`` and ``repeats``: structs of the word ``start`` at
    which a stretch of ``n`` windows begins, and ``at``, the repeated windows in it (all,
    if null). Texts without any are absent.
    """
    if window < PERIOD:
        raise ValueError(f"a window holds at least {PERIOD} words")
    context = rows.sparkSession.sparkContext
    anchors = context.broadcast(_filter_of(stored(_shared_anchors(rows, window), "shared-anchors")))
    stretches = stored(_stretches(rows, window, anchors), "stretches")
    # The first text with a stretch stands for all others that have the same. Minima are aggregated before
    # they are shuffled, and written, so that Spark can split the texts that share a stretch over many tasks.
    content = [F.first(c, ignorenulls=True).alias(c) for c in ("windows", "checks")]
    distinct = stored(stretches.groupBy("stretch").agg(F.min("key").alias("first"), *content), "distinct-stretches")
    again = stored(_repeated(distinct.select(F.explode("windows").alias("hash"))), "shared-windows")
    windows = stored(_explode_repeated(distinct, context.broadcast(_filter_of(again))), "windows")
    owners = windows.groupBy("window", "check").agg(F.min("first").alias("owner"), F.max("first").alias("last")).where("owner < last")
    earlier = windows.join(stored(owners.drop("last"), "window-owners"), ["window", "check"]).where("owner < first")
    partly = earlier.groupBy("stretch").agg(F.collect_list("at").alias("at"))
    judged = stored(distinct.select("stretch", "first").join(partly, "stretch", "left"), "judged-stretches")

    placed = stretches.select("key", "text_id", "start", "n", "stretch")
    copied = F.col("key") > F.col("first")
    repeat = F.struct("start", "n", F.when(~copied, F.col("at")).alias("at"))
    return placed.join(judged, "stretch").where(copied | F.col("at").isNotNull()).groupBy("key", "text_id").agg(F.collect_list(repeat).alias("repeats"))


def _covered(n_words: int, repeats: list[dict], window: int) -> np.ndarray:
    """True for each word inside a repeated window."""
    steps = np.zeros(n_words + 1, dtype=np.int64)
    for stretch in repeats:
        if stretch["at"] is None:
            steps[stretch["start"]] += 1
            steps[stretch["start"] + stretch["n"] + window - 1] -= 1
        else:
            at = np.array(stretch["at"]) + stretch["start"]
            np.add.at(steps, at, 1)
            np.add.at(steps, at + window, -1)
    return np.cumsum(steps[:n_words]) > 0


def remove_repeats(rows: DataFrame, key: str, text: str, window: int = WINDOW_WORDS) -> DataFrame:
    """Words of each text that stay once repeated passages are removed.

    A word goes if a run of ``window`` words that covers it also starts in a text
    with a smaller key. Returns ``key``, ``n_words``, ``n_removed`` and ``kept``
    (the words that stay, joined by one space). Words end at ASCII white space. A
    null text has no words; a row with a null key is left whole and takes nothing
    from others; rows that repeat a key count as one document.
    """
    texts = rows.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))
    # The list of repeats grows with the corpus, so it is never sent to all executors.
    repeats = repeated_stretches(texts.where("key IS NOT NULL"), window).hint("merge")
    paired = texts.join(repeats, ["key", "text_id"], "left").select("key", "text", "repeats")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, column in slices(batch, batch.column("text")):
                totals, gone, kept = [], [], []
                for text, repeats in zip(as_bytes(column), part.column("repeats").to_pylist()):
                    words, removed = text.split(), 0
                    totals.append(len(words))
                    if repeats:
                        cover = _covered(len(words), repeats, window)
                        removed = int(cover.sum())
                        words = [w for w, c in zip(words, cover.tolist()) if not c]
                    gone.append(removed)
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(totals), pa.array(gone), pa.array(kept, pa.binary()).cast(pa.string())], names=["key", "n_words", "n_removed", "kept"])

    kind = rows.schema[key].dataType.simpleString()
    return paired.mapInArrow(run, f"key {kind}, n_words long, n_removed long, kept string").withColumnRenamed("key", key)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    cleaned = remove_repeats(read(spark, tables_dir, "documents"), "doc_id", "text")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
