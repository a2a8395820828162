"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into so few segments that two of them within the allowed
distance agree in one segment up to a single bit. Every segment is indexed once
per bit with that bit left out, so such a pair meets under an equal key, and the
full distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeweave.llm.components import components
from tradeweave.llm.tables import read, stored
from tradeweave.llm.texts import as_bytes, map_texts

BITS = 64
SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
#: Groups up to this size are compared by shifting whole columns.
SMALL_GROUP = 8


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of them set it.

    Letters A to Z count as lower case, words end at ASCII white space. Fewer
    words than a shingle make one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    last = min(shingle, len(words))
    hashes = [digest(joined[a : b - 1], seed) for a, b in zip(starts, starts[last:])]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(bits), 65536):
        votes += bits[i : i + 65536].sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(bits), bitorder="little").view("<u8")[0])


def fingerprints(rows: DataFrame, text: str, keep: list[str], shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``keep`` and ``fingerprint``, the 64 bits as a signed long."""

    def work(column: pa.Array) -> list[np.ndarray]:
        return [np.array([fingerprint(t, shingle) for t in as_bytes(column)], dtype=np.uint64).view(np.int64)]

    return map_texts(rows, text, work, "fingerprint long", keep).select("row.*", "found.fingerprint")


def variant_masks(most_bits: int = MOST_BITS) -> list[int]:
    """Masks that keep one segment but for one of its bits, as signed longs."""
    segments = most_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    masks = []
    for low, high in zip(edges, edges[1:]):
        whole = (1 << high) - (1 << low)
        masks += [whole & ~(1 << bit) for bit in range(low, high)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _near(a: np.ndarray, b: np.ndarray, most_bits: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= most_bits


def link_group(values: np.ndarray, most_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the same members as all close pairs of a group would.

    Members found from one that is already linked leave the group at once, so a
    dense group of n members yields n - 1 links and takes few passes.
    """
    links, left = [], values
    while len(left) > 1:
        ahead, left = [left[0]], left[1:]
        while ahead and len(left):
            at = ahead.pop()
            close = _near(left, at, most_bits)
            found = left[close]
            if len(found):
                links.append((np.full(len(found), at), found))
                ahead.extend(found)
                left = left[~close]
    return links


def close_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints at most ``most_bits`` apart.

    Every pair that close is connected by the links, if not always directly.
    """
    masks = F.array(*(F.struct(F.lit(i).cast("short").alias("variant"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(variant_masks(most_bits))))
    keyed = distinct.select("fingerprint", F.explode(masks).alias("key")).select("key.*", "fingerprint")
    dealt = keyed.repartition("variant", "bits").sortWithinPartitions("variant", "bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def close(values: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
            """Link the groups that begin at ``starts``."""
            sizes = np.diff(np.append(starts, len(values)))
            group = np.repeat(np.where(sizes <= SMALL_GROUP, np.arange(len(starts)), -1), sizes)
            made = []
            for lag in range(1, SMALL_GROUP):
                ok = (group[lag:] == group[:-lag]) & (group[lag:] >= 0)
                a, b = values[:-lag][ok], values[lag:][ok]
                near = _near(a, b, most_bits)
                made.append((a[near], b[near]))
            for i in np.flatnonzero(sizes > SMALL_GROUP):
                made += link_group(values[starts[i] : starts[i] + sizes[i]], most_bits)
            a, b = (np.concatenate(x) for x in zip(*made))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        key = None
        for batch in batches:
            if not len(batch):
                continue
            variant, bits, values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            new = np.flatnonzero(np.append(True, (variant[1:] != variant[:-1]) | (bits[1:] != bits[:-1])))
            if held and (variant[0], bits[0]) != key:
                yield close(np.concatenate(held), np.array([0]))
                held = []
            key = (variant[-1], bits[-1])
            if held and len(new) > 1:
                held.append(values[: new[1]])
                yield close(np.concatenate(held), np.array([0]))
                held, values, new = [], values[new[1] :], new[1:] - new[1]
            if not held and new[-1]:
                yield close(values[: new[-1]], new[:-1])
            held.append(values if held else values[new[-1] :])
        if held:
            yield close(np.concatenate(held), np.array([0]))

    return dealt.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(rows: DataFrame, key: str, text: str, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Fingerprint of each row and the smallest key of its near-duplicate group.

    Returns ``key``, ``fingerprint`` (long), ``component`` and ``origin``, the
    smallest fingerprint that the group has under its smallest key. A link joins any
    two rows whose fingerprints differ in at most ``most_bits`` bits; groups are
    the connected components. Equal fingerprints are one node, so copies are
    never compared. Null and empty texts have fingerprint 0 and are linked like
    any other. A null key never names a group unless all its keys are null.
    """
    marked = stored(fingerprints(rows, text, [key], shingle).withColumnRenamed(key, "key"), "fingerprints")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("key").alias("first")), "fingerprints")
    roots = components(close_links(nodes.select("fingerprint"), most_bits)).withColumnRenamed("node", "fingerprint")
    rooted = stored(nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "components")
    named_first = F.when(F.col("first").isNotNull(), F.struct("first", "fingerprint"))
    smallest = stored(rooted.groupBy("root").agg(F.min(named_first).alias("least")), "components")
    named = stored(rooted.join(smallest, "root").select("fingerprint", F.col("least.first").alias("component"), F.col("least.fingerprint").alias("origin")), "components")
    return marked.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component", "origin")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, named by its smallest doc_id."""
    found = near_duplicates(read(spark, tables_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))
