"""Language identification with a small convolutional network over bytes.

The network embeds bytes, applies filters of several widths, keeps each
filter's maximum over a fixed-length window and ends in a softmax. It is trained
in numpy on a bounded sample of labelled texts. A text's prediction averages the
class probabilities of all its windows, so every byte of a long text counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeweave.llm.tables import read
from tradeweave.llm.texts import as_strings, map_texts

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8
#: Most different labelled texts used per language for training.
SAMPLE_PER_LANGUAGE = 600
#: Bytes convolved at a time, so that the work arrays stay in the CPU cache.
CHUNK_WINDOWS = 32


@dataclass
class ByteNetwork:
    """Weights of the network. ``filters[k]`` is the k-th tap of all filters."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unfolded inputs and filter responses (before the bias) of byte windows.

        Both have one row per channel and end in (windows, positions), so that
        products and maxima run over contiguous memory.
        """
        n, length = windows.shape
        taps = len(self.filters)
        stream = np.zeros(n * (length + taps - 1) + taps - 1, dtype=np.uint8)
        stream[: 1 - taps].reshape(n, -1)[:, :length] = windows
        embedded = np.take(np.ascontiguousarray(self.embedding.T), stream, axis=1)
        unfolded = np.concatenate([embedded[:, k : k + n * (length + taps - 1)] for k in range(taps)])
        response = self.filters.reshape(-1, self.filters.shape[2]).T @ unfolded
        return unfolded.reshape(len(unfolded), n, -1)[..., :length], response.reshape(len(response), n, -1)[..., :length]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Class probabilities of each window."""
        out = []
        for i in range(0, len(windows), CHUNK_WINDOWS):
            part = windows[i : i + CHUNK_WINDOWS]
            pooled = np.maximum(self.features(part)[1].max(axis=2).T + self.bias, 0)
            out.append(softmax(pooled @ self.out + self.out_bias))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)), dtype=np.float32)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut(text: bytes, length: int = WINDOW) -> np.ndarray:
    """The whole text as fixed-length windows, the last one padded with zeros."""
    n = max(1, -(-len(text) // length))
    return np.frombuffer(text.ljust(n * length, b"\0"), dtype=np.uint8).reshape(n, length)


def train(texts: list[str], languages: list[str], epochs: int = 4, seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on windows of labelled texts.

    Up to four evenly spaced windows of each text are used. With no text there
    is no language to learn, and the network's class list is empty.
    """
    known = sorted(set(languages))
    rng = np.random.default_rng(seed)
    taps = np.zeros((max(WIDTHS), 1, len(WIDTHS) * FILTERS), dtype=np.float32)
    for i, width in enumerate(WIDTHS):
        taps[:width, :, i * FILTERS : (i + 1) * FILTERS] = 1
    net = ByteNetwork(
        known,
        rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        (rng.normal(0, 0.25, (max(WIDTHS), EMBEDDING, taps.shape[2])) * taps).astype(np.float32),
        np.zeros(taps.shape[2], dtype=np.float32),
        rng.normal(0, 0.1, (taps.shape[2], len(known))).astype(np.float32),
        np.zeros(len(known), dtype=np.float32),
    )
    if not known:
        return net
    windows, target = [], []
    for text, language in zip(texts, languages):
        whole = cut(text.encode())
        picked = whole[np.unique(np.linspace(0, len(whole) - 1, 4).astype(int))]
        windows.append(picked)
        target += [known.index(language)] * len(picked)
    x, y = np.concatenate(windows), np.array(target)
    weight = (len(y) / np.bincount(y) / len(known))[y].astype(np.float32)
    names = ("embedding", "filters", "bias", "out", "out_bias")
    mean, square, step = {n: 0.0 for n in names}, {n: 0.0 for n in names}, 0
    epochs = max(epochs, -(-300 * 64 // len(y)))
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for i in range(0, len(y), 64):
            at = order[i : i + 64]
            step += 1
            for name, g in _gradients(net, x[at], y[at], weight[at], taps).items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.999 * square[name] + 0.001 * g * g
                move = (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                setattr(net, name, (getattr(net, name) - 0.004 * move).astype(np.float32))
    return net


def _gradients(net: ByteNetwork, x: np.ndarray, y: np.ndarray, weight: np.ndarray, taps: np.ndarray) -> dict[str, np.ndarray]:
    unfolded, response = net.features(x)
    best = response.argmax(axis=2).T
    top = response.max(axis=2).T + net.bias
    pooled = np.maximum(top, 0)
    error = softmax(pooled @ net.out + net.out_bias)
    error[np.arange(len(y)), y] -= 1
    error *= weight[:, None] / len(y)
    back = (error @ net.out.T) * (top > 0)
    rows = np.arange(len(y))[:, None]
    seen = unfolded[:, rows, best]
    filters = np.einsum("enf,nf->ef", seen, back, optimize=True).reshape(net.filters.shape) * taps
    flat = (back[:, :, None] * net.filters.reshape(-1, net.filters.shape[2]).T[None]).reshape(*back.shape, len(net.filters), -1)
    embedding = np.zeros_like(net.embedding)
    padded = np.pad(x, ((0, 0), (0, len(net.filters) - 1)))
    for k in range(len(net.filters)):
        np.add.at(embedding, padded[rows, best + k], flat[:, :, k])
    return {"embedding": embedding, "filters": filters, "bias": back.sum(0), "out": pooled.T @ error, "out_bias": error.sum(0)}


def predict(net: ByteNetwork, texts: list[str]) -> tuple[list[str], list[float]]:
    """Language and its mean probability over all windows of each text."""
    lettered = [any(map(str.isalpha, t)) for t in texts]
    names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    at = [i for i, ok in enumerate(lettered) if ok and net.languages]
    if at:
        cuts = [cut(texts[i].encode()) for i in at]
        counts = np.array([len(c) for c in cuts])
        sums = np.add.reduceat(net.probabilities(np.concatenate(cuts)), np.cumsum(counts) - counts, axis=0)
        means = sums / counts[:, None]
        for i, row in zip(at, means):
            best = int(row.argmax())
            names[i], scores[i] = net.languages[best], float(min(1.0, row[best]))
    return names, scores


def draw(labelled: DataFrame, text: str, language: str, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Up to ``per_language`` different texts of every language in the labelled rows.

    Copies of a text count once. Rows without a text or a language are left out. The
    sample depends only on the texts, so it is the same however the rows are partitioned.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    # Twice the wanted number, so that an estimated count hardly ever draws too few.
    shares = rows.groupBy("language").agg((F.lit(2.0 * per_language) / F.approx_count_distinct("text")).alias("share"))
    drawn = rows.join(F.broadcast(shares), "language").where(chance < F.col("share")).select("text", "language").distinct()
    place = F.row_number().over(Window.partitionBy("language").orderBy(chance, "text"))
    return drawn.withColumn("place", place).where(F.col("place") <= per_language).select("text", "language")


def fit(labelled: DataFrame, text: str, language: str, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork:
    """Train on up to ``per_language`` different texts of every labelled language."""
    sample = sorted(map(tuple, draw(labelled, text, language, per_language).collect()))
    return train([t for t, _ in sample], [k for _, k in sample])


def identify(rows: DataFrame, text: str, net: ByteNetwork, keep: list[str] | None = None) -> DataFrame:
    """Add each text's language: struct ``row`` and struct ``found`` (language, score).

    A null text, or one without a letter, gets ``und`` with score 0.
    """
    return map_texts(rows, text, lambda column: predict(net, as_strings(column)), "language string, score double", keep)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the quarter of documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, predicted from its text alone."""
    documents = read(spark, tables_dir, "documents")
    net = fit(documents.where(~held_out()), "text", "lang")
    found = identify(documents, "text", net, ["doc_id"])
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), F.col("found.language").alias("lang_pred"), "found.score")
