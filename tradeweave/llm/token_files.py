"""Token ids in compressed binary files of byte planes.

Ids are cut into blocks of fixed size. A block is stored as four planes, one for
each byte of its 32-bit ids, and each plane is compressed with zstandard: the high
bytes are nearly constant and shrink to almost nothing. An index at the end of
the file gives each plane's place, so that any block can be read alone.

Layout: planes | documents (Arrow stream: key, n_tokens) | index (little-endian
64-bit: per block the number of ids and the sizes of its four planes) | footer
(64-bit: sizes of documents and index) | ``IDPLANE1``.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeweave.llm.files import open_input, read_files, write_files
from tradeweave.llm.tables import read
from tradeweave.llm.texts import as_bytes, forget_long, slices

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16
PLANES = 4
END_ID = 1
#: Words whose ids a worker remembers; it starts anew when they are full.
REMEMBERED = 600_000
_SEPARATOR_EVERY = 200
_ENDED = re.compile(rb"[A-Za-z][.,]\Z")


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space.

    Such a tokenizer gives a text the ids of its words in turn, so each distinct
    word is encoded once per worker. ``lower`` tells that it ignores letter case.
    """

    def __init__(self, path: str, separator: str = "<|startoftext|>", lower: bool = True):
        self.tokenizer = Tokenizer.from_file(path)
        self.separator, self.separator_id, self.lower = separator, self.tokenizer.token_to_id(separator), lower
        self.ids: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words; a final stop or comma after a letter is a word of its own."""
        ended = [w for w in words if _ENDED.search(w)]
        stems = {w[:-1] for w in ended} | {b".", b","}
        self._encode([w for w in {*words, *stems}.difference(ended) if w not in self.ids])
        for word in ended:
            self.ids[word] = self.ids[word[:-1]] + self.ids[word[-1:]]

    def _encode(self, words: list[bytes]) -> None:
        """Encode words, many to a call, told apart by a special token."""
        plain = [w for w in words if b"<|" not in w]
        groups = [plain[i : i + _SEPARATOR_EVERY] for i in range(0, len(plain), _SEPARATOR_EVERY)]
        coded = self.tokenizer.encode_batch_fast([self.separator.join(w.decode() for w in g) for g in groups], add_special_tokens=False)
        for group, found in zip(groups, coded):
            ids = np.array(found.ids, dtype="<u4")
            cuts = np.flatnonzero(ids == self.separator_id)
            for word, a, b in zip(group, [0, *(cuts + 1)], [*cuts, len(ids)]):
                self.ids[word] = ids[a:b].tobytes()
        for word in words:
            if b"<|" in word:
                self.ids[word] = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text."""
        split = [(t.lower() if self.lower and b"<|" not in t else t).split() for t in texts]
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        new = list({w for words in split for w in words if w not in self.ids})
        self._learn(new)
        found = [np.frombuffer(b"".join(map(self.ids.__getitem__, words)), dtype="<u4") for words in split]
        # A word with a final stop was learnt with its stem.
        forget_long(self.ids, [*new, *(w[:-1] for w in new)])
        return found


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's own encoder for a tokenizer file, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def pack(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of a block of ids."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T)
    return [zstandard.compress(p.tobytes(), 3) for p in planes]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids of a block from its compressed planes."""
    rows = [np.frombuffer(zstandard.decompress(p), dtype=np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4")[:, 0]


def write_ids(out: pa.NativeFile, documents: Iterator[tuple[object, np.ndarray]], key_type: pa.DataType) -> int:
    """Write documents' ids to an open file and return how many ids it holds."""
    held, size, total, index, keys, counts = [], 0, 0, [], [], []

    def flush(ids: np.ndarray) -> None:
        planes = pack(ids)
        index.extend([len(ids), *map(len, planes)])
        for plane in planes:
            out.write(plane)

    for key, ids in documents:
        keys.append(key)
        counts.append(len(ids))
        held.append(ids)
        size += len(ids)
        total += len(ids)
        if size >= BLOCK_IDS:
            joined = np.concatenate(held)
            whole = size - size % BLOCK_IDS
            for i in range(0, whole, BLOCK_IDS):
                flush(joined[i : i + BLOCK_IDS])
            held, size = [joined[whole:].copy()], size - whole
    if size:
        flush(np.concatenate(held))
    table = pa.table({"key": pa.array(keys, key_type), "n_tokens": pa.array(counts, pa.int64())})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    listed, placed = sink.getvalue(), np.array(index, dtype="<i8").tobytes()
    out.write(listed)
    out.write(placed)
    out.write(np.array([len(listed), len(placed)], dtype="<i8").tobytes() + MAGIC)
    return total


def read_ids(file: pa.NativeFile) -> Iterator[tuple[object, Iterator[np.ndarray]]]:
    """Each document's key and its ids in pieces, in file order.

    A document's pieces must be used before the next document is asked for.
    """
    end = file.size()
    file.seek(end - 24)
    footer = file.read(24)
    if footer[16:] != MAGIC:
        raise ValueError("not a token id file, or one cut short")
    listed, placed = np.frombuffer(footer[:16], dtype="<i8").tolist()
    file.seek(end - 24 - placed - listed)
    table = pa.ipc.open_stream(file.read(listed)).read_all()
    index = np.frombuffer(file.read(placed), dtype="<i8").reshape(-1, 1 + PLANES)
    file.seek(0)

    def blocks() -> Iterator[np.ndarray]:
        for _, *sizes in index.tolist():
            yield unpack([file.read(n) for n in sizes])

    left, more = np.zeros(0, dtype="<u4"), blocks()

    def pieces(n: int) -> Iterator[np.ndarray]:
        nonlocal left
        while n:
            if not len(left):
                left = next(more)
            piece, left = left[:n], left[n:]
            n -= len(piece)
            yield piece

    for batch in table.to_batches(max_chunksize=4096):
        for key, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            yield key, pieces(n)


def write_token_files(rows: DataFrame, key: str, text: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode texts and write their ids in ascending key order, one file per partition.

    Each text's ids are followed by ``end_id``; a null text has only that. Null
    keys come first. Returns the file list with ``start``, the number of ids in
    all files before.
    """
    ordered = rows.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")

    def write(out: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> int:
        def documents() -> Iterator[tuple[object, np.ndarray]]:
            for batch in batches:
                for part, column in slices(batch, batch.column(1)):
                    for k, ids in zip(part.column(0).to_pylist(), encoder(tokenizer).encode(as_bytes(column))):
                        yield k, np.append(ids, np.uint32(end_id))

        first = next(batches)
        kind, batches = first.schema.field(0).type, _chained(first, batches)
        return write_ids(out, documents(), kind)

    files = write_files(ordered, "token-ids", ".ids", write)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0).cast("long")))


def _chained(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def read_token_files(files: DataFrame, key_type: str) -> DataFrame:
    """Per document of the files: key, start, n_tokens and the ids' CRC-32."""

    def rows(file: dict) -> Iterator[pa.RecordBatch]:
        start, made = file["start"], []
        with open_input(file["path"]) as opened:
            for key, pieces in read_ids(opened):
                crc = n = 0
                for piece in pieces:
                    crc, n = zlib.crc32(piece.tobytes(), crc), n + len(piece)
                made.append({"key": key, "start": start, "n_tokens": n, "ids_crc32": crc})
                start += n
                if len(made) == 4096:
                    yield pa.RecordBatch.from_pylist(made)
                    made = []
        if made:
            yield pa.RecordBatch.from_pylist(made)

    return read_files(files, rows, f"key {key_type}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids to token files and describe what they hold.

    ``tokenizer`` is a tokenizer file; by default the lower-casing word BPE in the
    folder that ``TOKENIZER_DIR`` names.
    """
    documents = read(spark, tables_dir, "documents")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(documents, "doc_id", "text", path)
    return read_token_files(files, documents.schema["doc_id"].dataType.simpleString()).withColumnRenamed("key", "doc_id")
