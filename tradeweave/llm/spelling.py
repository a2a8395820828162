"""Grouping the spelling variants of a vocabulary.

Two words are near if one letter inserted, deleted or replaced turns one into the
other. Such words agree in their first or their second half, so only words with an
equal half are compared. The comparison is bit-sliced: for every position and letter
a bit set names the words that have it there, and walking along a query's letters
updates, for all words at once, the sets of words reached without an error and with
one. A shifted position stands for a letter too many or too few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeweave.llm.tables import stored

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A word is a variant of a near word that occurs at least so many times as often.
FORM_RATIO = 5
#: Words, and letters, that are compared at a time.
TILE_WORDS, TILE_LETTERS = 2048, 1 << 17
#: Most words with an equal half that one task indexes; larger groups are split.
GROUP_WORDS = 16_384

_ROW = ("length", "tail", "half", "block", "role", "word", "n")


def letter_runs(text: Column, least: int = LEAST_LETTERS) -> Column:
    """Runs of Latin letters with at least ``least`` letters, A to Z in lower case."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(f"[a-zÀ-ÿ]{{{least},}}"), F.lit(0))


class PositionIndex:
    """Bit sets over a list of words, one for each position and letter that occur."""

    def __init__(self, words: list[str]):
        self.words = words
        self.codes, self.lengths, self.at = _codes(words)
        lanes = (len(words) + 63) // 64
        place = np.arange(len(self.codes)) - np.repeat(self.at, self.lengths)
        self.slots, slot = np.unique((place << 21) | self.codes, return_inverse=True)
        owner = np.repeat(np.arange(len(words)), self.lengths)
        # The last row is the empty set.
        self.sets = np.zeros((len(self.slots) + 1, lanes), dtype=np.uint64)
        np.bitwise_or.at(self.sets, (slot, owner >> 6), np.uint64(1) << (owner & 63).astype(np.uint64))
        self.of_length = {}
        for length in np.unique(self.lengths).tolist():
            self.of_length[length] = self.members(self.lengths == length)

    def members(self, chosen: np.ndarray) -> np.ndarray:
        """The set of the words for which ``chosen`` is true."""
        padded = np.zeros(self.sets.shape[1] * 64, dtype=bool)
        padded[: len(chosen)] = chosen
        return np.packbits(padded, bitorder="little").view(np.uint64)

    def having(self, place: int, letters: np.ndarray) -> np.ndarray:
        """For each letter, the words that have it at ``place``."""
        if place < 0:
            return np.zeros((len(letters), self.sets.shape[1]), dtype=np.uint64)
        wanted = (place << 21) | letters
        slot = np.searchsorted(self.slots, wanted)
        slot[slot == len(self.slots)] = 0
        return self.sets[np.where(self.slots[slot] == wanted, slot, len(self.slots))]

    def near(self, queries: list[str], length: np.ndarray, tail: np.ndarray) -> np.ndarray:
        """For each query, the set of words one edit away.

        A pair is reported for its shorter ``length`` only, and in a group of equal
        second halves (``tail``) only if the first halves differ. So of all groups
        that hold both words exactly one reports them.
        """
        codes, sizes, at = _codes(queries)
        rows = np.argsort(-sizes, kind="stable")
        found = np.zeros((len(queries), self.sets.shape[1]), dtype=np.uint64)
        same_head = np.zeros_like(found)
        nothing = np.zeros(self.sets.shape[1], dtype=np.uint64)
        exact = np.tile(self.members(np.ones(len(self.words), dtype=bool)), (len(queries), 1))
        replaced, shorter, longer = np.zeros_like(found), np.zeros_like(found), np.zeros_like(found)
        for j in range(int(sizes.max(initial=0)) + 1):
            split = tail[rows] & (length[rows] // 2 == j)
            same_head[rows[split]] = exact[split]
            ends = int(np.searchsorted(-sizes[rows], -j))
            done, at_end = rows[ends:], slice(ends, len(rows))
            equal, one_more, one_less = (self.of_length.get(n, nothing) for n in (j, j + 1, j - 1))
            as_shorter = (replaced[at_end] & equal) | ((longer[at_end] | exact[at_end]) & one_more)
            found[done] = np.where((length[done] == j)[:, None], as_shorter, shorter[at_end] & one_less)
            rows = rows[:ends]
            exact, replaced, shorter, longer = exact[:ends], replaced[:ends], shorter[:ends], longer[:ends]
            if not ends:
                break
            letters = codes[at[rows] + j]
            here, ahead = self.having(j, letters), self.having(j + 1, letters)
            longer = (longer | exact) & ahead
            shorter = (shorter & self.having(j - 1, letters)) | exact
            replaced = (replaced & here) | (exact & ~here)
            exact = exact & here
        return found & ~same_head


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words in a row, each word's length and its start."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    return codes, lengths, np.cumsum(lengths) - lengths


def _tiles(rows: dict[str, np.ndarray]) -> Iterator[slice]:
    """Cut rows into tiles of bounded words and letters."""
    letters = np.cumsum([len(w) for w in rows["word"]])
    start, n = 0, len(letters)
    while start < n:
        before = letters[start - 1] if start else 0
        end = min(start + TILE_WORDS, max(start + 1, int(np.searchsorted(letters, before + TILE_LETTERS, "right"))))
        yield slice(start, end)
        start = end


def _best(index: PositionIndex, counts: np.ndarray, queries: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    """Number of near words of each query that has any, and the most frequent of them."""
    row, lane = np.nonzero(near)
    hit, bit = np.nonzero(np.unpackbits(near[row, lane].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    pairs = zip(row[hit].tolist(), (lane[hit] * 64 + bit).tolist())
    ranked = sorted((r, -int(counts[w]), index.words[w]) for r, w in pairs)
    rows, total = np.unique(np.array([r for r, _, _ in ranked], dtype=np.int64), return_counts=True)
    first = np.cumsum(total) - total
    best = [ranked[i] for i in first.tolist()]
    columns = [pa.array(queries[rows], pa.string()), pa.array(total), pa.array([-n for _, n, _ in best], pa.int64()), pa.array([w for _, _, w in best], pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "form_n", "form"])


def _take(rows: dict[str, np.ndarray], chosen) -> dict[str, np.ndarray]:
    return {name: column[chosen] for name, column in rows.items()}


def _compare(index_rows: dict[str, np.ndarray], queries: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Near words of every query among the index rows of its own group."""
    for cut in _tiles(index_rows):
        part = _take(index_rows, cut)
        index = PositionIndex(part["word"].tolist())
        for ask in _tiles(queries):
            asked = _take(queries, ask)
            near = index.near(asked["word"].tolist(), asked["length"], asked["tail"])
            groups, which = np.unique(asked["group"], return_inverse=True)
            near &= np.stack([index.members(part["group"] == g) for g in groups])[which]
            if near.any():
                yield _best(index, part["n"], asked["word"], near)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk through rows sorted by group; small groups are compared many at a time."""
    held: list[dict[str, np.ndarray]] = []
    n_held, group, last = 0, 0, None

    def flush(upto: int) -> Iterator[pa.RecordBatch]:
        """Compare the groups held that are complete, those before group ``upto``."""
        nonlocal held, n_held
        rows = {name: np.concatenate([h[name] for h in held]) for name in held[0]}
        held = [_take(rows, rows["group"] >= upto)]
        n_held = len(held[0]["group"])
        # A split group was compared when its queries came.
        rows = _take(rows, (rows["group"] < upto) & (rows["role"] == 0))
        starts = np.flatnonzero(np.diff(rows["group"], prepend=-1))
        size = np.diff(np.append(starts, len(rows["group"])))
        of_row = np.repeat(size, size)
        small = _take(rows, (of_row > 1) & (of_row <= TILE_WORDS // 4))
        edges = np.append(np.flatnonzero(np.diff(small["group"], prepend=-1)), len(small["group"]))
        start = 0
        while start < edges[-1]:
            end = int(edges[np.searchsorted(edges, start + TILE_WORDS, "right") - 1])
            pack = _take(small, slice(start, end))
            yield from _compare(pack, pack)
            start = end
        for at, n in zip(starts, size):
            if n > TILE_WORDS // 4:
                whole = _take(rows, slice(at, at + n))
                yield from _compare(whole, whole)

    split, split_group = {}, None
    for batch in batches:
        if not len(batch):
            continue
        columns = dict(zip(_ROW, batch.columns))
        new = np.zeros(len(batch), dtype=bool)
        for name in _ROW[:4]:
            new[1:] |= pc.not_equal(columns[name][1:], columns[name][:-1]).to_numpy(zero_copy_only=False)
        ahead = tuple(columns[name][0].as_py() for name in _ROW[:4])
        new[0] = ahead != last
        last = tuple(columns[name][len(batch) - 1].as_py() for name in _ROW[:4])
        rows = {name: columns[name].to_numpy(zero_copy_only=False) for name in ("length", "tail", "role", "word", "n")}
        rows["group"] = group + np.cumsum(new)
        group = int(rows["group"][-1])
        # Queries of a split group stream past the index held for it.
        asks = rows["role"] == 2
        for g in np.unique(rows["group"][asks]).tolist():
            if split_group != g:
                pending = {name: np.concatenate([*(h[name] for h in held), column[~asks]]) for name, column in rows.items()}
                split, split_group = _take(pending, pending["group"] == g), g
            yield from _compare(split, _take(rows, asks & (rows["group"] == g)))
        held.append(_take(rows, ~asks))
        n_held += int((~asks).sum())
        if n_held > 4 * TILE_WORDS:
            yield from flush(group)
    if held:
        yield from flush(group + 1)


def near_words(vocabulary: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """For each word with a near one: ``n_near``, and the near word of largest ``n`` as ``form`` with ``form_n``.

    ``vocabulary`` has distinct words and their ``n``. Ties go to the smaller word.
    """
    size = F.char_length("word")
    halves = []
    for length in (size, size - 1):
        head = F.floor(length / 2).cast("int")
        halves.append(F.struct(length.alias("length"), F.lit(False).alias("tail"), F.substring("word", F.lit(1), head).alias("half")))
        halves.append(F.struct(length.alias("length"), F.lit(True).alias("tail"), F.right("word", length - head).alias("half")))
    keyed = vocabulary.select(F.explode(F.array(*halves)).alias("key"), "word", "n").select("key.*", "word", "n")
    key = ["length", "tail", "half"]
    large = stored(keyed.groupBy(*key).agg(F.ceil(F.count("*") / group_words).cast("int").alias("blocks")).where("blocks > 1"), "large-groups")
    sized = keyed.join(large, key, "left")
    # Role 0 is indexed and asked, 1 only indexed, 2 only asked.
    own = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(0).alias("block"), F.lit(0).alias("role")))).otherwise(
        F.concat(
            F.array(F.struct(F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int").alias("block"), F.lit(1).alias("role"))),
            F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(b.alias("block"), F.lit(2).alias("role"))),
        )
    )
    rows = sized.select(*key, F.explode(own).alias("dealt"), "word", "n").select(*key, "dealt.*", "word", "n")
    dealt = rows.repartition(*key, "block").sortWithinPartitions(*key, "block", "role")
    found = dealt.select(*_ROW).mapInArrow(_search, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Where each ``word`` ends if one follows ``form`` as far as it goes, as ``root``.

    Every round doubles the steps taken, so their number grows with the logarithm
    of the longest chain. Forms must not run in a circle.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("went")), "word-roots")
        reached = moved.select("word", "root")
        if moved.where("went").isEmpty():
            return reached


def spelling_variants(words: DataFrame, word: str, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """Groups the variants of each word of a corpus under their commonest form.

    ``words`` has one row per occurrence. Words with fewer than ``least_letters``
    letters or ``least_count`` occurrences are left out, as are nulls. A word's
    ``form`` is its near word of largest ``n`` if that is at least ``ratio`` times
    the word's own; ``root`` is where the forms lead, or the word itself. Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    counted = words.select(F.col(f"`{word}`").alias("word")).where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), "vocabulary")
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    follows = F.col("form_n") >= ratio * F.col("n")
    named = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(follows, F.col(c)).alias(c) for c in ("form", "form_n"))), "word-forms")
    roots = last_forms(named.where("form IS NOT NULL"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
