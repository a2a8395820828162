"""Benchmark decontamination with a generalised suffix automaton.

The benchmark's items are built into one automaton over words. Each document's
words are streamed through it, which gives the longest item passage that ends at
every word. Passages as long as a window mark the words they cover.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeweave.llm.files import open_input, open_output
from tradeweave.llm.tables import read
from tradeweave.llm.texts import as_bytes, map_texts
from tradeweave.session import fresh_dir

WINDOW_WORDS = 10
#: Share of a document's words above which the whole document goes.
MOST_COVERED = 0.5
#: Item words held by one automaton; a larger benchmark has several, and texts pass through one after another.
BLOCK_WORDS = 200_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(_LOWER).split()


class Passages:
    """Suffix automaton of all items; says which items' windows end at a word."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = window
        coded = []
        for name, words in items:
            if words:
                ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
                self.shortest = min(self.shortest, len(ids))
                coded.append((name, ids))
                last = 0
                for c in ids:
                    last = self._extend(last, c)
        #: Items with a window that ends in a state, by the window's length there.
        self.items: dict[int, set[str]] = {}
        self.whole: dict[int, set[str]] = {}
        for name, ids in coded:
            state = 0
            for i, c in enumerate(ids):
                state = self.next[state][c]
                while self.length[self.link[state]] >= window:
                    state = self.link[state]
                if i + 1 >= window:
                    self.items.setdefault(state, set()).add(name)
            if len(ids) < window:
                self.whole.setdefault(state, set()).add(name)
        self.pairs = np.unique(np.array([a << 32 | b for _, ids in coded for a, b in zip(ids, ids[1:])], dtype=np.int64))

    def _extend(self, last: int, c: int) -> int:
        """Add one word after state ``last`` and return the new last state."""
        if c in self.next[last]:
            q = self.next[last][c]
            return q if self.length[q] == self.length[last] + 1 else self._split(last, c, q)
        state = self._state({}, self.length[last] + 1, 0)
        p = last
        while p >= 0 and c not in self.next[p]:
            self.next[p][c] = state
            p = self.link[p]
        if p >= 0:
            q = self.next[p][c]
            self.link[state] = q if self.length[q] == self.length[p] + 1 else self._split(p, c, q)
        return state

    def _state(self, follow: dict[int, int], length: int, link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, c: int, q: int) -> int:
        copy = self._state(dict(self.next[q]), self.length[p] + 1, self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(c) == q:
            self.next[p][c] = copy
            p = self.link[p]
        return copy

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Covered word ranges (end exclusive, in order, disjoint) and their items."""
        spans: list[tuple[int, int]] = []
        names: set[str] = set()
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        for first, stop in self._runs(ids):
            state, length = 0, 0
            for i in range(first, stop):
                c = int(ids[i])
                while state and c not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if c in self.next[state]:
                    state, length = self.next[state][c], length + 1
                reach = length if length >= self.window else 0
                up = state
                if reach:
                    while self.length[self.link[up]] >= self.window:
                        up = self.link[up]
                    names |= self.items[up]
                if self.shortest < self.window:
                    while up:
                        if up in self.whole and self.length[up] <= length:
                            names |= self.whole[up]
                            reach = max(reach, self.length[up])
                        up = self.link[up]
                if reach:
                    start = i + 1 - reach
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i + 1))
        return spans, names

    def _runs(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of words that neighbour each other in some item, if long enough."""
        if self.shortest > 1 and len(self.pairs):
            pairs = ids[:-1] << 32 | ids[1:]
            at = np.searchsorted(self.pairs, pairs)
            known = (ids[:-1] >= 0) & (ids[1:] >= 0) & (self.pairs[np.minimum(at, len(self.pairs) - 1)] == pairs)
            extra = 1
        else:
            known, extra = ids >= 0, 0
        edge = np.diff(np.concatenate(([0], known, [0])).astype(np.int8))
        for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
            if b + extra - a >= self.shortest:
                yield int(a), int(b) + extra


class StoredBlocks:
    """Automata in the shared folder; iterating loads one at a time."""

    def __init__(self, paths: list[str]):
        self.paths = paths
        self.only: Passages | None = None

    def __iter__(self) -> Iterator[Passages]:
        for path in self.paths:
            block = self.only
            if block is None:
                with open_input(path) as source:
                    block = pickle.loads(source.read())
            if len(self.paths) == 1:
                self.only = block
            yield block
            del block


def _cut(words: list[bytes], window: int, most: int) -> Iterator[list[bytes]]:
    """Parts of about ``most`` words that together hold every window of an item."""
    for at in range(0, max(1, len(words) - window + 1), most):
        yield words[at : at + most + window - 1]


def benchmark_blocks(items: DataFrame, key: str, text: str, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> StoredBlocks:
    """Automata of all items, each over a bounded number of words.

    Tasks build them from the items dealt to them and write them to the shared folder.
    """
    folder = fresh_dir(items.sparkSession, "benchmark-blocks")
    named = items.select(F.col(key).cast("string").alias("name"), F.col(text).alias("text"))
    # A word takes about six bytes. A task with more words than a block holds builds several.
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = named.repartition(max(1, round(size / (6 * block_words))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def save(held: list[tuple[str, list[bytes]]]) -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.automaton"
            with open_output(path) as out:
                out.write(pickle.dumps(Passages(held, window)))
            return pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

        held, total = [], 0
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                for words in _cut(words_of(data), window, block_words):
                    if held and total + len(words) > block_words + window:
                        yield save(held)
                        held, total = [], 0
                    if words:
                        held.append((name, words))
                        total += len(words)
        if held:
            yield save(held)

    return StoredBlocks(sorted(r.path for r in dealt.mapInArrow(build, "path string").collect()))


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges joined where they touch, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(rows: DataFrame, text: str, items: DataFrame, item_key: str, item_text: str, keep: list[str] | None = None, window: int = WINDOW_WORDS, clean: bool = False) -> DataFrame:
    """Struct ``row`` and struct ``found`` (n_words, spans, items, cleaned) per row.

    ``spans`` are the word ranges covered by any run of ``window`` consecutive
    words of an item, or by a whole shorter item; ``items`` are the keys of items
    that have such a run in the text, as sorted strings. Null texts and null
    items have no words; items with a null key mark words but are not listed. ``cleaned`` is the text
    without the covered words if ``clean`` asks for it, else null.
    """
    keep = list(rows.columns if keep is None else keep)
    blocks = benchmark_blocks(items, item_key, item_text, window)

    def work(column: pa.Array) -> list[list]:
        texts = as_bytes(column)
        split = [words_of(data) for data in texts]
        covered: list[list[tuple[int, int]]] = [[] for _ in texts]
        names: list[set[str]] = [set() for _ in texts]
        for block in blocks:
            for i, words in enumerate(split):
                ranges, items_found = block.scan(words)
                covered[i] = merged([*covered[i], *ranges])
                names[i] |= items_found
            del block  # before the next one is loaded
        spans = [[{"first": a, "stop": b} for a, b in c] for c in covered]
        cleaned = [without_spans(data, c).decode() if clean else None for data, c in zip(texts, covered)]
        return [list(map(len, split)), spans, [sorted(n - {None}) for n in names], cleaned]

    return map_texts(rows, text, work, "n_words long, spans array<struct<first:long,stop:long>>, items array<string>, cleaned string", keep)


def hit_words(spans: F.Column) -> F.Column:
    """Number of words that the ranges cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["first"])


def without_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text with everything from each range's first to its last word cut out."""
    if not spans:
        return data
    flags = np.frombuffer(data.translate(_LOWER), dtype=np.uint8) != 32
    edge = np.diff(np.concatenate(([0], flags, [0])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    out, at = [], 0
    for first, stop in spans:
        out.append(data[at : starts[first]])
        at = ends[stop - 1]
    return b"".join([*out, data[at:]])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit and items found."""
    found = find_passages(read(spark, tables_dir, "documents"), "text", read(spark, tables_dir, "benchmark"), "item_id", "text", ["doc_id"])
    hit = hit_words(F.col("found.spans"))
    return found.select(
        "row.doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
