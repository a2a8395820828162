"""SentencePiece encoding and decoding over a lattice of pieces.

Each distinct word is expanded to all its substrings of bounded length, these are
joined by equality to the piece table, and the matches, grouped by word, form a
lattice. A fold over the lattice picks the word's pieces. The models served here
are of the byte-pair kind, whose result is defined by merges in order of score and
not by the best total score, so the fold replays those merges on the lattice.
"""

from __future__ import annotations

import heapq
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeweave.llm.tables import read
from tradeweave.llm.texts import as_strings, forget_long, map_texts

SPACE = "▁"
#: Words up to this length share one lattice; longer ones are merged one by one.
LATTICE_CHARS = 24
#: Words whose pieces a worker remembers; it starts anew when they are full.
REMEMBERED = 600_000
_NONE = np.int32(2**31 - 1)
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PieceTable:
    """Pieces of a model file, for encoding whole words by merges."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.names = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.rank = {self.names[i]: r for r, i in enumerate(order)}
        self.ids = {self.names[i]: i for i in plain}
        self.by_rank = np.array(order, dtype=np.int32)
        self.longest = max(map(len, self.rank))
        keys = np.array([_key(np.frombuffer(p.encode("utf-32-le"), dtype="<u4")) for p in self.rank], dtype=np.uint64)
        by_key = np.argsort(keys)
        self.keys, self.ranks = keys[by_key], np.arange(len(keys), dtype=np.int32)[by_key]
        self.known: dict[str, bytes] = {}

    def lattice(self, words: list[str]) -> np.ndarray:
        """Rank of the piece at [word, start, length], or a large number."""
        width = max(map(len, words))
        chars = np.zeros((len(words), width + self.longest), dtype="<u4")
        for i, word in enumerate(words):
            chars[i, : len(word)] = np.frombuffer(word.encode("utf-32-le"), dtype="<u4")
        edges = np.full((len(words), width, self.longest + 1), _NONE)
        key = np.zeros((len(words), width), dtype=np.uint64)
        for n in range(1, min(width, self.longest) + 1):
            key = _step(key, chars[:, n - 1 : n - 1 + width])
            inside = np.flatnonzero(chars[:, n - 1 : n - 1 + width])
            wanted = key.ravel()[inside]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            match = self.keys[at] == wanted
            rows, starts = np.divmod(inside[match], width)
            edges[rows, starts, n] = self.ranks[at[match]]
        return edges

    def fold(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word: merge the neighbours of lowest rank, leftmost first."""
        edges = self.lattice(words)
        lengths = np.array([len(w) for w in words])
        width = edges.shape[1]
        after = np.minimum(np.arange(width) + 1, lengths[:, None])
        alive = np.arange(width) < lengths[:, None]
        live = np.arange(len(words))
        while len(live):
            middle = after[live]
            end = np.take_along_axis(np.pad(middle, ((0, 0), (0, 1)), constant_values=width), middle, axis=1)
            span = end - np.arange(width)
            ok = alive[live] & (middle < lengths[live, None]) & (span <= self.longest)
            ranks = edges[live[:, None], np.arange(width), np.where(ok, span, 0)]
            first = ranks.argmin(axis=1)
            merge = np.flatnonzero(ranks[np.arange(len(live)), first] < _NONE)
            row, at = live[merge], first[merge]
            alive[row, middle[merge, at]] = False
            after[row, at] = end[merge, at]
            live = row
        row, at = np.nonzero(alive)
        ranks = edges[row, at, after[row, at] - at]
        known = ranks < _NONE
        packed = self.by_rank[np.where(known, ranks, 0)].tobytes()
        ends = 4 * np.cumsum(np.bincount(row, minlength=len(words)))
        out = [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        for k in np.unique(row[~known]):
            out[k] = self.pack([words[k][i : after[k, i]] for i in np.flatnonzero(alive[k])])
        return out

    def pack(self, pieces: list[str]) -> bytes:
        """Ids of pieces; a character without a piece is written byte by byte."""
        ids: list[int] = []
        for piece in pieces:
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return np.array(ids, dtype=np.int32).tobytes()

    def merge(self, word: str) -> list[str]:
        """The same merges for one long word, in nearly linear time."""
        parts: list[str | None] = list(word)
        left, right = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        heap: list[tuple[int, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and right[i] < len(parts):
                joined = parts[i] + parts[right[i]]
                if joined in self.rank:
                    heapq.heappush(heap, (self.rank[joined], i, joined))

        for i in range(len(word)):
            offer(i)
        while heap:
            _, i, joined = heapq.heappop(heap)
            if parts[i] is None or right[i] >= len(parts) or parts[i] + parts[right[i]] != joined:
                continue
            gone = right[i]
            parts[i], parts[gone], right[i] = joined, None, right[gone]
            if right[i] < len(parts):
                left[right[i]] = i
            offer(left[i])
            offer(i)
        return [p for p in parts if p is not None]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, those of like length together."""
        words.sort(key=len)
        short = [w for w in words if len(w) <= LATTICE_CHARS]
        found = [p for i in range(0, len(short), 4000) for p in self.fold(short[i : i + 4000])]
        found += [self.pack(self.merge(w)) for w in words[len(short) :]]
        self.known.update(zip(words, found))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in {w for words in split for w in words} if w not in self.known]
        self._learn(new)
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32) for words in split]
        forget_long(self.known, new)
        return found

    def decoder(self) -> list[bytes]:
        """The bytes that each id stands for."""
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        return [values.get(i, name.replace(SPACE, " ").encode() if name in self.ids else b"") for i, name in enumerate(self.names)]


def _step(key: np.ndarray, char: np.ndarray) -> np.ndarray:
    """Extend substring keys by one character each."""
    key = (key ^ (char.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(32))


def _key(chars: np.ndarray) -> np.uint64:
    key = np.zeros(1, dtype=np.uint64)
    for c in chars:
        key = _step(key, np.array([c]))
    return key[0]


_tables: dict[str, tuple[PieceTable, list[bytes]]] = {}


def table(path: str) -> tuple[PieceTable, list[bytes]]:
    """The worker's own piece table and decoder, kept between tasks."""
    if path not in _tables:
        made = PieceTable(path)
        _tables[path] = made, made.decoder()
    return _tables[path]


def decode(ids: np.ndarray, values: list[bytes]) -> str:
    """The text that ids stand for; the space put before a text is taken off."""
    return b"".join(map(values.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def encode_texts(rows: DataFrame, text: str, model: str, keep: list[str] | None = None) -> DataFrame:
    """Struct ``row`` and struct ``found`` (ids, decoded) for each text.

    ``decoded`` is the text read back from the ids. It equals the text, but for a
    literal U+2581, which the format reads as a space. Null and empty texts have
    no ids.
    """

    def work(column: pa.Array) -> list:
        pieces, values = table(model)
        found = pieces.encode(as_strings(column))
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
        return [ids, [decode(f, values) for f in found]]

    return map_texts(rows, text, work, "ids array<int>, decoded string", keep)


def model_file(model: str | None = None) -> str:
    """The given model file, or the byte-pair one in the ``TOKENIZER_DIR`` folder."""
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    found = encode_texts(read(spark, tables_dir, "documents"), "text", model_file(model), ["doc_id", "text"])
    same = F.col("found.decoded") == F.coalesce("row.text", F.lit(""))
    return found.select("row.doc_id", F.size("found.ids").cast("long").alias("n_pieces"), "found.ids", same.alias("round_trip"))
