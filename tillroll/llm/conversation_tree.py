"""Prefix tree of conversations, to see how many tokens shared openings could save.

Conversations become sequences of turn digests, equal ones are counted once, and the sorted
sequences are cut into shards. A shard writes its part of the tree as balanced parentheses:
a node opens, its subtree follows, it closes. The bracket that closes a node delimits its
subtree, and every figure of a subtree is then a difference of two running sums. Nodes that
neighbouring shards share lie on the path between them; each shard adds only what it saw
first, so that their sums merge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

#: Distinct conversations in a shard.
SHARD = 10_000
#: Bytes of a turn's digest.
_TURN = 16
#: Brackets in a block, and nodes whose ends are looked up at once.
_BLOCK = 64
_AT_ONCE = 1 << 16
#: Conversation ids joined into one piece of text at a time.
_IDS = 50_000

_FIGURES = ("n_convs", "n_children", "n_leaves", "saved_chars")
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_chars long, ends string, shared string, shared_parent string"
)


def sequences(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """``conv_id``, its ``path`` of turn digests, the turns' ``chars`` and ``ends``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow each other by
    ``turn``, null first; equal ones by their digest, and repeated rows are turns of their own.
    A null role or text counts as empty, and rows without ``conv_id`` are left out.
    ``everyone`` may name further conversations, which have no turns. ``ends`` is a digest of
    the whole path. A task holds 32 bytes for each turn of a conversation, not its text.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.struct(
        "turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("key"),
        F.length(text).alias("chars"),
    )
    rows = turns.select("conv_id", said.alias("said"))
    if everyone is not None:
        rows = rows.unionByName(everyone.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    return (
        rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
        .select("conv_id", F.unhex(F.array_join("said.key", "")).alias("path"), F.col("said.chars").alias("chars"))
        .withColumn("ends", F.md5("path"))
    )


def _common(a: bytes, b: bytes) -> int:
    """Turns that two paths share at their start."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // _TURN
    d = 0
    while a[d : d + _TURN] == b[d : d + _TURN]:
        d += _TURN
    return d // _TURN


def _first_at_most(values: np.ndarray, start: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Per pair of ``start`` and ``most``, the first position from there on with no larger value.

    Blocks whose minimum is larger are passed over, by the same search over the minima.
    """
    blocks = np.pad(values, (0, -len(values) % _BLOCK + _BLOCK), constant_values=-2).reshape(-1, _BLOCK)
    block = start // _BLOCK
    fits = (blocks[block] <= most[:, None]) & (np.arange(_BLOCK) >= (start % _BLOCK)[:, None])
    missing = np.flatnonzero(~fits.any(1))
    if len(missing):
        block[missing] = _first_at_most(blocks.min(1), block[missing] + 1, most[missing])
        fits[missing] = blocks[block[missing]] <= most[missing, None]
    return block * _BLOCK + fits.argmax(1)


class Parentheses:
    """A tree given by sorted, distinct paths, as brackets; nodes are numbered as they open."""

    def __init__(self, depths: np.ndarray, common: np.ndarray):
        """``common[i]`` is the depth at which path ``i`` leaves the one before; -1 at first."""
        opened = depths - common
        closed = np.append(depths[:-1] - common[1:], depths[-1] + 1)
        brackets = np.repeat(np.tile([1, -1], len(depths)), np.stack([opened, closed], 1).ravel())
        self.excess = np.cumsum(brackets)
        self.opens = np.flatnonzero(brackets == 1)
        self.depth = self.excess[self.opens] - 1
        #: The node at which each path ends.
        self.last = np.cumsum(opened) - 1
        #: Nodes that close right after they open.
        self.leaf = brackets[self.opens + 1] == -1
        n = len(self.opens)
        closes = [
            _first_at_most(self.excess, self.opens[i : i + _AT_ONCE] + 1, self.depth[i : i + _AT_ONCE])
            for i in range(0, n, _AT_ONCE)
        ]
        #: The node after each node's subtree.
        self.after = np.arange(n) + (np.concatenate(closes) - self.opens + 1) // 2
        by_depth = np.argsort(self.depth, kind="stable")
        self._sorted = self.depth[by_depth] * n + by_depth
        self.parent = self.newest(self.depth - 1, np.arange(n))

    def newest(self, depth: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The last node of a depth that opens before another; -1 above the root."""
        n = len(self.opens)
        return np.where(depth < 0, -1, self._sorted[np.searchsorted(self._sorted, depth * n + before) - 1] % n)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum of a figure over each node's subtree."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.after] - sums[:-1]

    def least_below(self, values: np.ndarray) -> np.ndarray:
        ranges = np.stack([np.arange(len(values)), self.after], 1).ravel()
        return np.minimum.reduceat(np.append(values, np.iinfo(np.int64).max), ranges)[::2]


def _shard_nodes(shard: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one shard's paths; ``side`` marks the last path before it and the first after."""
    own = shard[shard["side"] == 0].sort_values("path")
    paths = own["path"].tolist()
    before, after = ([bytes(p) for p in shard["path"][shard["side"] == side]] for side in (-1, 1))
    common = np.array([-1, *map(_common, paths, paths[1:])])
    tree = Parentheses(np.array([len(p) // _TURN for p in paths]), common)
    n = len(tree.opens)

    # Nodes on the way to a neighbouring shard, by depth: the first to open, or the last.
    earlier = _common(before[0], paths[0]) + 1 if before else 0
    later = _common(paths[-1], after[0]) + 1 if after else 0
    first = np.arange(n) >= earlier
    shared = np.full(n, None, object)
    shared[:earlier] = [hashlib.md5(paths[0][: d * _TURN]).hexdigest() for d in range(earlier)]
    spine = tree.newest(np.arange(later), np.full(later, n))
    shared[spine] = [hashlib.md5(paths[-1][: d * _TURN]).hexdigest() for d in range(later)]

    leaf = tree.leaf.copy()
    leaf[tree.last[-1]] &= later <= tree.depth[tree.last[-1]]
    chars = np.concatenate([[0], *(c[k + 1 if k < 0 else k :] for c, k in zip(own["chars"], common))]).astype(np.int64)
    members, least = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    members[tree.last], least[tree.last] = own["n"], own["conv_id"]
    ends = np.full(n, None, object)
    ends[tree.last] = own["ends"]
    convs, least = tree.below(members), tree.least_below(least)
    above = tree.parent
    known = (above >= 0) & np.equal(shared[above], None).astype(bool)
    return pd.DataFrame({
        "conv_id": least, "depth": tree.depth,
        "parent_conv_id": pd.array(np.where(known, least[above], 0), "Int64"),
        "n_convs": convs, "n_children": np.bincount(above[(above >= 0) & first], minlength=n),
        "n_leaves": tree.below(leaf), "saved_chars": tree.below((convs - first) * chars),
        "ends": ends, "shared": shared, "shared_parent": np.where(above >= 0, shared[above], None),
    }).assign(parent_conv_id=lambda t: t["parent_conv_id"].where(known))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations that :func:`sequences` gives.

    A node is named by ``conv_id``, the smallest conversation that starts with it, and its
    ``depth`` in turns; the root of depth 0 belongs to all. ``parent_conv_id`` names its parent
    (null for the root). ``n_convs`` counts the conversations that start with it,
    ``n_children`` the nodes one turn deeper, ``n_leaves`` the childless nodes in its subtree.
    ``saved_chars`` sums, over the subtree, the characters of each node's last turn times its
    conversations but one. ``ends`` is that of the conversations that end there, if any do.
    No conversations give no rows.
    """
    distinct = stored(
        conversations.groupBy("path").agg(
            F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.any_value("chars").alias("chars"),
            F.any_value("ends").alias("ends"),
        ),
        "distinct-conversations",
    )
    shards = -(-distinct.count() // SHARD) or 1
    # Stored, as the bounds of a range partitioning may differ when it runs again.
    dealt = stored(distinct.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "conversation-shards")
    # One row a shard.
    order = Window.orderBy("shard")
    edges = dealt.groupBy("shard").agg(F.min("path").alias("least"), F.max("path").alias("most"))
    beside = edges.select("shard", F.lag("most").over(order).alias("before"), F.lead("least").over(order).alias("after"))
    marks = beside.select("shard", F.expr("stack(2, -1, before, 1, after) AS (side, path)")).where("path IS NOT NULL")
    rows = dealt.withColumn("side", F.lit(0)).unionByName(marks, allowMissingColumns=True)
    found = stored(rows.groupBy("shard").applyInPandas(_shard_nodes, _NODES), "conversation-nodes")

    merged = stored(
        found.where("shared IS NOT NULL").groupBy("shared").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *[F.sum(c).alias(c) for c in _FIGURES],
            F.max("ends").alias("ends"), F.max("shared_parent").alias("shared_parent"),
        ),
        "shared-nodes",
    )
    columns = ["conv_id", "depth", "parent_conv_id", *_FIGURES, "ends"]
    single = found.where("shared IS NULL")
    hanging = single.where("shared_parent IS NOT NULL").drop("parent_conv_id", "shared").unionByName(merged.drop("shared"))
    parents = merged.select(F.col("shared").alias("shared_parent"), F.col("conv_id").alias("parent_conv_id"))
    return single.where("shared_parent IS NULL").select(columns).unionByName(
        hanging.join(parents, "shared_parent", "left").select(columns)
    )


def id_digests(conversations: DataFrame) -> DataFrame:
    """``ends`` and the SHA-256 of the ids of the conversations that end there.

    The ids are ascending, in decimal and joined by commas. They are joined in bounded pieces
    and hashed piece by piece, so that any number of equal conversations needs little memory.
    """
    pieces = (
        conversations.groupBy("ends", F.floor(F.col("conv_id") / _IDS).alias("piece"))
        .agg(F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))
    )

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for batch in batches:
            done = []
            for ends, ids in zip(batch["ends"], batch["ids"]):
                if ends == now:
                    digest.update(b",")
                else:
                    if now is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = ends, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["ends", "ends_sha256"])
        if now is not None:
            yield pd.DataFrame([(now, digest.hexdigest())], columns=["ends", "ends_sha256"])

    return pieces.repartition("ends").sortWithinPartitions("ends", "piece").mapInPandas(hashed, "ends string, ends_sha256 string")
