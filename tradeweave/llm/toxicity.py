"""Toxicity of texts from tagged spans, by a linear-chain conditional random field.

Documents are labelled, words are not. Word forms that stand in many different
places of toxic training texts and hardly in clean ones label the tokens that the
field is trained on. Forward-backward marginals then give each word's probability
of being toxic, from which a text's score and its offending spans follow.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeweave.llm.chains import ChainModel, bucket, marginals, pad, train
from tradeweave.llm.tables import read
from tradeweave.llm.texts import as_bytes, forget_long, map_texts

#: Texts are tagged in chains of this many words.
CHAIN_WORDS = 64
#: Most labelled texts of each kind that are trained on, and their longest size.
TOXIC_TEXTS, CLEAN_TEXTS, TRAINED_CHARS = 1200, 3600, 100_000
#: Most chains used for fitting weights.
TRAINED_CHAINS = 3_000
#: Chance that a form only looks toxic in the sample must be below this.
DOUBT = 1e-6
THRESHOLD = 0.7
#: Numbers of toxic words that may be asked of a toxic text.
MENTIONS = (1, 2, 3)
#: Lengths of the beginnings by which inflected words are known.
STEMS = range(4, 9)
#: Words whose scores a worker remembers; it starts anew when they are full.
REMEMBERED = 600_000

_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„‘’¿¡…"


def plain(word: bytes) -> str:
    """A word in lower case without surrounding punctuation."""
    return word.decode().lower().strip(_EDGES)


def forms(word: str) -> list[str]:
    """The word itself and its longer beginnings, which inflected words share."""
    return [f"={word}", *(f"^{word[:n]}" for n in STEMS if len(word) > n)]


def features(word: str) -> list[int]:
    """Weight buckets of a word, always as many."""
    return [bucket("*"), bucket(f"={word}"), *(bucket(f"{n}{word[:n]}") for n in STEMS)]


def toxic_forms(texts: list[list[str]], toxic: list[bool]) -> set[str]:
    """Word forms that tell toxic texts from clean ones.

    A form counts once for each different word before it, so that copies of one
    text, however many, weigh as much as a single one.
    """
    places = defaultdict(lambda: (set(), set()))
    sizes = [1, 1]
    for words, bad in zip(texts, toxic):
        sizes[bad] += len(words)
        for before, word in zip(["", *words], words):
            if word:
                for form in forms(word):
                    places[form][bad].add(before)
    share = sizes[1] / sum(sizes)
    return {f for f, (clean, bad) in places.items() if len(clean) <= 0.05 * len(bad) and share ** len(bad) * max(1, len(bad)) ** len(clean) < DOUBT}


def text_score(found: np.ndarray, needed: int) -> float:
    """The ``needed``-th highest word probability, 0 for a text with fewer words."""
    return float(np.partition(found, -needed)[-needed]) if len(found) >= needed else 0.0


def learn(texts: list[str], toxic: list[bool], seed: int = 3) -> tuple[ChainModel, int]:
    """Train on labelled texts; with no toxic text every word scores as clean.

    Also returns how many toxic words make a text toxic: one mention may be a
    quotation, so the number that tells the training texts apart best is used.
    """
    split = [[plain(w) for w in t.encode().split()] for t in texts]
    telling = toxic_forms(split, toxic)
    chains, marks = [], []
    for words, bad in zip(split, toxic):
        for i in range(0, len(words), CHAIN_WORDS):
            part = words[i : i + CHAIN_WORDS]
            mark = np.array([bad and any(f in telling for f in forms(w)) for w in part], dtype=np.int64)
            if bad == mark.any():  # an unmarked stretch of a toxic text says little
                chains.append(part)
                marks.append(mark)
    chosen = np.random.default_rng(seed).permutation(len(chains))
    chosen = sorted(chosen, key=lambda i: not marks[i].any())[:TRAINED_CHAINS]
    if not chosen:
        chains, marks, chosen = [[""]], [np.zeros(1, dtype=np.int64)], [0]
    known: dict[str, list[int]] = {}
    coded = [np.array([known.get(w) or known.setdefault(w, features(w)) for w in chains[i]]) for i in chosen]
    model = train(coded, [marks[i] for i in chosen], 2)
    found = list(Scorer(model).words([t.encode() for t in texts]))
    wrong = [sum((text_score(f, k) >= THRESHOLD) != bad for f, bad in zip(found, toxic)) for k in MENTIONS]
    return model, MENTIONS[int(np.argmin(wrong))]


class Scorer:
    """Word probabilities of whole texts, with each distinct word scored once."""

    def __init__(self, model: ChainModel):
        self.model = model
        self.scores: dict[bytes, float] = {}

    def _learn(self, words: list[bytes]) -> None:
        for i in range(0, len(words), 20_000):
            part = words[i : i + 20_000]
            found = self.model.emissions(np.array([features(plain(w)) for w in part]))
            self.scores.update(zip(part, (found[:, 1] - found[:, 0]).tolist()))

    def words(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Probability of each word of each text to be toxic."""
        split = [t.split() for t in texts]
        if len(self.scores) > REMEMBERED:
            self.scores.clear()
        new = list({w for words in split for w in words if w not in self.scores})
        self._learn(new)
        rows = [np.array([self.scores[w] for w in words], dtype=np.float32) for words in split]
        forget_long(self.scores, new)
        chains = [r[i : i + CHAIN_WORDS] for r in rows for i in range(0, len(r), CHAIN_WORDS)]
        if chains:
            lead, real = pad(chains)
            found = marginals(np.stack([np.zeros_like(lead), lead], axis=2), real, self.model.moves)[0][..., 1][real]
        at = 0
        for row in rows:
            yield found[at : at + len(row)] if len(row) else row
            at += len(row)


def spans(text: bytes, toxic: np.ndarray) -> list[dict[str, int]]:
    """Code point ranges of runs of toxic words."""
    out, at, chars, last = [], 0, 0, -2
    for i, word in enumerate(text.split() if toxic.any() else []):
        start = text.index(word, at)
        if toxic[i]:
            chars += len(text[at:start].decode())
            end = chars + len(word.decode())
            if last == i - 1:
                out[-1]["stop"] = end
            else:
                out.append({"start": chars, "stop": end})
            last, chars, at = i, end, start + len(word)
        else:
            chars += len(text[at : start + len(word)].decode())
            at = start + len(word)
    return out


def score(rows: DataFrame, text: str, model: ChainModel, needed: int = 1, keep: list[str] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """Struct ``row`` and struct ``found`` (score, spans) for each text.

    The score is the ``needed``-th highest probability of a word to be toxic; a
    text with fewer words, or a null one, scores 0. ``spans`` are the offending code point ranges.
    """
    held = rows.sparkSession.sparkContext.broadcast(model)
    workers: list[Scorer] = []

    def work(column: pa.Array) -> list[list]:
        if not workers:
            workers.append(Scorer(held.value))
        texts = as_bytes(column)
        found = list(workers[0].words(texts))
        return [[text_score(f, needed) for f in found], [spans(t, f >= threshold) for t, f in zip(texts, found)]]

    return map_texts(rows, text, work, "score double, spans array<struct<start:long,stop:long>>", keep)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the third of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> tuple[ChainModel, int]:
    """Train on a bounded sample of labelled documents, drawn by a hash of the key.

    Only the sampled keys are sent to the scan of the texts.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    draw = F.xxhash64(F.col("key"))
    drawn = known.where("label = 1").orderBy(draw, "key").limit(TOXIC_TEXTS).unionAll(known.where("label = 0").orderBy(draw, "key").limit(CLEAN_TEXTS))
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text") <= TRAINED_CHARS)
    sample = sorted(map(tuple, texts.join(F.broadcast(drawn), "key").select("key", "text", "label").collect()))
    return learn([t for _, t, _ in sample], [bool(v) for _, _, v in sample])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    documents = read(spark, tables_dir, "documents")
    model, needed = fit(documents, read(spark, tables_dir, "labels").where(~held_out()), "doc_id", "text", "toxic")
    found = score(documents, "text", model, needed, ["doc_id"])
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), "found.spans")
