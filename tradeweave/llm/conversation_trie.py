"""The prefix trie of a table of conversations.

Every distinct beginning of a conversation is a node, so the trie shows which
prompts and turns conversations share and how much text a cache of prefixes
saves. Conversations are sorted by their turns, which puts those that share a
beginning side by side. Within a block of them, union-find joins neighbours in
descending order of their common length, and every merge of components makes a
branching node. Only nodes that hold a block's first or last conversation can go
on in another block. These few are contracted to one row per block and merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeweave.llm.tables import stored

#: Bytes of a turn's key: the MD5 of role and text, then the length of the text.
KEY_BYTES = 20
#: Most distinct conversations, and most bytes of their keys, that one block holds.
BLOCK_PATHS, BLOCK_BYTES = 50_000, 32 << 20
NO_ENDS = hashlib.sha256(b"").hexdigest()

_BLOCK_FIELDS = (
    "block long, first boolean, last boolean, node binary, parent binary, depth long, conversation long, parent_conversation long, "
    "n_conversations long, n_children long, n_leaves long, saved_bytes long, ends string, before long, upto long"
)


def turn_key(role: Column, text: Column) -> Column:
    """Stands for a turn: equal for equal role and text (null: empty), and never null."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    both = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.md5(both.cast("binary")), F.lpad(F.hex(F.octet_length(text).cast("long")), 8, "0"))


def _shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths begin with alike."""
    low, high = 0, min(len(a), len(b)) // KEY_BYTES
    if a[: high * KEY_BYTES] == b[: high * KEY_BYTES]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * KEY_BYTES : middle * KEY_BYTES] == b[low * KEY_BYTES : middle * KEY_BYTES]:
            low = middle
        else:
            high = middle
    return low


def _prefix_ids(path: bytes) -> np.ndarray:
    """Name of each prefix of a path, the empty one first."""
    digest = hashlib.md5()
    ids = [digest.digest()]
    for at in range(0, len(path), KEY_BYTES):
        digest.update(path[at : at + KEY_BYTES])
        ids.append(digest.copy().digest())
    return np.array(ids, dtype=object)


def merge_neighbours(lengths: np.ndarray, shared: np.ndarray, smallest: np.ndarray) -> dict[str, np.ndarray]:
    """Segments of a block's forest: nodes in a row that hold the same conversations.

    ``shared`` has the common length of each path and the next. A segment spans the
    paths ``low`` to ``high`` and the depths ``top`` to ``bottom``; ``parent`` is the
    segment above it (-1 for the one that holds the root).
    """
    n = len(lengths)
    leader, low, high = list(range(n)), list(range(n)), list(range(n))
    depth, children, least = lengths.tolist(), [0] * n, smallest.tolist()
    below: list[list[int]] = [[] for _ in range(n)]
    rows, parents = [], []

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    def close(c: int, top: int) -> int:
        """Turn a component into the segment that begins at depth ``top``."""
        rows.append((low[c], high[c], top, depth[c], children[c], least[c]))
        parents.append(-1)
        for s in below[c]:
            parents[s] = len(rows) - 1
        return len(rows) - 1

    for i in np.argsort(-shared, kind="stable").tolist():
        a, b, at = find(i), find(i + 1), int(shared[i])
        for c in (a, b):
            if depth[c] > at:
                below[c] = [close(c, at + 1)]
                children[c], depth[c] = 1, at
        if len(below[a]) < len(below[b]):
            a, b = b, a
        leader[b] = a
        below[a] += below[b]
        below[b] = []
        children[a] += children[b]
        low[a], high[a], least[a] = min(low[a], low[b]), max(high[a], high[b]), min(least[a], least[b])
    close(find(0), 0)
    names = ("low", "high", "top", "bottom", "children", "least")
    return {name: np.array(column) for name, column in zip(names, zip(*rows))} | {"parent": np.array(parents)}


def block_nodes(block: int, paths: list[bytes], counts: list[int], smallest: list[int], ends: list[str]) -> pa.RecordBatch:
    """All nodes of the trie of one block of sorted, distinct paths.

    Their counts are final if the node is closed, that is if it holds neither the
    first nor the last path. Open nodes are named, as are open parents.
    """
    n = len(paths)
    lengths = np.array([len(p) // KEY_BYTES for p in paths])
    shared = np.array([_shared_turns(a, b) for a, b in zip(paths, paths[1:])], dtype=np.int64)
    sizes = np.frombuffer(b"".join(paths), dtype=np.uint8).reshape(-1, KEY_BYTES)[:, 16:].copy().view(">u4").ravel().astype(np.int64)
    text = np.concatenate(([0], np.cumsum(sizes)))
    start = np.concatenate(([0], np.cumsum(lengths)))

    def bytes_upto(path: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return text[start[path] + depth] - text[start[path]]

    def sums(values: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(values)))

    every, counted = np.arange(n), np.array(counts)
    whole = bytes_upto(every, lengths)
    before_new = np.concatenate(([0], bytes_upto(every[1:], shared)))
    members, weights, fresh = sums(counted), sums(counted * whole), sums(whole - before_new)
    leaves = sums(np.append(shared < lengths[:-1], True))

    s = merge_neighbours(lengths, shared, np.array(smallest))
    spans = s["bottom"] - s["top"] + 1
    seg = np.repeat(np.arange(len(spans)), spans)
    depth = np.arange(len(seg)) - np.repeat(np.cumsum(spans) - spans, spans) + s["top"][seg]
    low, high = s["low"][seg], s["high"][seg]
    # The root has no text of its own.
    before = np.where(depth > 0, bytes_upto(low, np.maximum(depth - 1, 0)), 0)
    held = members[high + 1] - members[low]
    distinct = whole[low] - before + fresh[high + 1] - fresh[low + 1]
    saved = weights[high + 1] - weights[low] - held * before - distinct

    inner = depth > s["top"][seg]
    above = np.where(inner, seg, s["parent"][seg])
    first, last = low == 0, high == n - 1
    on_first, on_last = _prefix_ids(paths[0]), _prefix_ids(paths[-1])

    def names(segment: np.ndarray, at: np.ndarray) -> np.ndarray:
        found = np.full(len(at), None, dtype=object)
        is_first = (segment >= 0) & (at >= 0) & (s["low"][segment] == 0)
        is_last = (segment >= 0) & (at >= 0) & ~is_first & (s["high"][segment] == n - 1)
        found[is_first], found[is_last] = on_first[at[is_first]], on_last[at[is_last]]
        return found

    ended = depth == lengths[low]
    columns = {
        "block": np.full(len(seg), block),
        "first": first,
        "last": last,
        "node": pa.array(names(seg, depth), pa.binary()),
        "parent": pa.array(names(above, depth - 1), pa.binary()),
        "depth": depth,
        "conversation": s["least"][seg],
        "parent_conversation": pa.array(s["least"][above], mask=depth == 0),
        "n_conversations": held,
        "n_children": np.where(depth < s["bottom"][seg], 1, s["children"][seg]),
        "n_leaves": leaves[high + 1] - leaves[low],
        "saved_bytes": saved,
        "ends": pa.array([ends[i] if e else None for i, e in zip(low.tolist(), ended.tolist())], pa.string()),
        "before": before,
        "upto": bytes_upto(low, depth),
    }
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def _forests(most_paths: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Maps sorted conversations (path, conversation) to nodes, block by block.

    A path that many conversations follow costs one entry: their ids go
    through a running hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        paths, counts, smallest, ends = [], [], [], []
        size, digest = 0, None
        for batch in batches:
            for path, conversation in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if paths and path == paths[-1]:
                    counts[-1] += 1
                    digest.update(b",%d" % conversation)
                    continue
                if paths:
                    ends.append(digest.hexdigest())
                if len(paths) >= most_paths or size >= BLOCK_BYTES:
                    yield block_nodes(block, paths, counts, smallest, ends)
                    block, size = block + 1, 0
                    paths, counts, smallest, ends = [], [], [], []
                paths.append(path)
                counts.append(1)
                smallest.append(conversation)
                size += len(path)
                digest = hashlib.sha256(b"%d" % conversation)
        if paths:
            yield block_nodes(block, paths, counts, smallest, [*ends, digest.hexdigest()])

    return run


def _merged(rows: DataFrame) -> DataFrame:
    """One row per open node, from its rows in all blocks that hold it.

    A block can't see that the block before it already has the beginning of its
    first path, or that the next one continues its last path. What was counted
    twice for that is taken back here.
    """
    blocks = rows.where("depth = 0").select("block")
    # One row per block; each holds thousands of conversations.
    follows = blocks.select("block", F.lag("block").over(Window.partitionBy(F.lit(0)).orderBy("block")).alias("previous"))
    heads = rows.where("first").select("block", "node", "depth", "upto").join(follows, "block")
    tails = rows.where("last").select(F.col("block").alias("previous"), "node")
    seams = heads.join(tails, ["previous", "node"]).groupBy("block", "previous").agg(F.max(F.struct("depth", "upto")).alias("known"))
    seams = stored(seams, "trie-seams")
    longest = rows.where("last").groupBy("block").agg(F.max("depth").alias("length"))
    continued = seams.select(F.col("previous").alias("block"), F.col("known.depth").alias("length")).join(longest, ["block", "length"]).select("block", F.lit(1).alias("continued"))
    seen = rows.join(seams.select("block", "known"), "block", "left").join(continued, "block", "left")
    known = F.col("first") & (F.col("depth") <= F.col("known.depth"))
    again = {
        "n_children": -F.when(known & (F.col("depth") < F.col("known.depth")), 1).otherwise(0),
        "n_leaves": -F.when(F.col("last"), F.coalesce("continued", F.lit(0))).otherwise(0),
        "saved_bytes": F.when(known, F.col("known.upto") - F.col("before")).otherwise(0),
    }
    totals = [F.sum(F.col(c) + again.get(c, F.lit(0))).alias(c) for c in ("n_conversations", "n_children", "n_leaves", "saved_bytes")]
    return seen.groupBy("node", "parent", "depth").agg(F.min("conversation").alias("conversation"), *totals, F.max("ends").alias("ends"))


def prefix_trie(turns: DataFrame, conversation: str, order: str, key: str, block_paths: int = BLOCK_PATHS) -> DataFrame:
    """Every node of the prefix trie, one row each.

    ``turns`` has one row per turn: its conversation (an integer), its place and its
    ``turn_key``. Turns stand in ascending ``order``, nulls first, ties by key. A row
    with a null key only says that its conversation exists, even if it has no
    turn; rows without a conversation are left out. No conversations have no trie.

    A node at ``depth`` stands for the first so many turns of ``conversation``, the
    smallest that has them. ``parent_conversation`` names its parent likewise (null
    for the root). ``saved_bytes`` is the text that a cache saves in the node's
    subtree: each node's last text for all its conversations but one. ``ends`` is the
    SHA-256 of the ascending ids, comma-joined, of conversations that end there.

    A conversation is held as one row of 20 bytes a turn, never with its texts.
    """
    placed = F.when(F.col(key).isNotNull(), F.struct(F.col(order).alias("at"), F.col(key).alias("key")))
    kept = turns.where(F.col(conversation).isNotNull()).select(F.col(conversation).cast("long").alias("conversation"), placed.alias("turn"))
    inorder = F.sort_array(F.collect_list("turn"))
    paths = kept.groupBy("conversation").agg(F.unhex(F.array_join(F.transform(inorder, lambda t: t["key"]), "")).alias("path"))
    dealt = paths.select("path", "conversation").repartitionByRange("path").sortWithinPartitions("path", "conversation")
    nodes = stored(dealt.mapInArrow(_forests(block_paths), _BLOCK_FIELDS), "trie-nodes")

    merged = stored(_merged(nodes.where("first OR last")), "trie-open-nodes")
    result = ["conversation", "depth", "parent_conversation", "n_conversations", "n_children", "n_leaves", "saved_bytes", "ends"]
    parents = merged.select(F.col("node").alias("parent"), F.col("conversation").alias("open_parent"))
    closed = nodes.where("NOT first AND NOT last").join(parents, "parent", "left").withColumn("parent_conversation", F.coalesce("open_parent", "parent_conversation"))
    spread = merged.join(parents, "parent", "left").withColumnRenamed("open_parent", "parent_conversation")
    return closed.select(*result).unionByName(spread.select(*result)).withColumn("ends", F.coalesce("ends", F.lit(NO_ENDS)))
