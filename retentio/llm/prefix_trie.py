"""Counts over the trie of conversation prefixes, in flat tables addressed by a minimal perfect hash.

Conversations are dealt into shards. Each shard numbers its distinct prefixes
without gaps, so counts are plain arrays and a node's parent is one index. A
node that several shards hold is summed up between two passes, so an opening
that very many conversations share costs one row per shard.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentio.sources.storage import materialise

# Turns in a shard, about; a shard takes some 100 bytes of memory for each.
TURNS_PER_SHARD = 200_000
# Places tried at each level of the hash, by prefix without a slot.
SPARE_ROOM = 1.5


class NodeTable:
    """Slots 0 to n - 1 for n distinct 128-bit digests, given as two arrays of 64 bits.

    Every level deals the digests that are left to a bitmap; those alone in
    their place stay there, and the set bits before a place give its slot. The digest
    kept in a slot tells whether a digest that is looked up is really the one.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.firsts: list[int] = []
        keys, used = np.stack([high, low]).astype(np.uint64), 0
        kept = []
        while keys.shape[1]:
            places = self._places(keys, len(self.levels), int(keys.shape[1] * SPARE_ROOM) + 1)
            alone = np.bincount(places, minlength=int(keys.shape[1] * SPARE_ROOM) + 1) == 1
            stays = alone[places]
            self.levels.append(np.where(alone, np.cumsum(alone) - 1, -1))
            self.firsts.append(used)
            staying = keys[:, stays]
            kept.append(staying[:, np.argsort(places[stays])])
            used += staying.shape[1]
            keys = keys[:, ~stays]
        self.keys = np.concatenate(kept, axis=1) if kept else keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        # Another mix of both halves at each level, so that no two digests meet at all of them.
        mixed = (keys[0] + np.uint64(2 * level + 1) * keys[1]) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return self.keys.shape[1]

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for digests that the table doesn't hold."""
        keys = np.stack([high, low]).astype(np.uint64)
        found, open_ = np.full(keys.shape[1], -1), np.arange(keys.shape[1])
        for level, (ranks, first) in enumerate(zip(self.levels, self.firsts)):
            rank = ranks[self._places(keys[:, open_], level, len(ranks))]
            slot = np.where(rank < 0, 0, rank + first)
            right = (rank >= 0) & (self.keys[:, slot] == keys[:, open_]).all(axis=0)
            found[open_[right]] = slot[right]
            open_ = open_[~right]
        return found


def _add_up(values: np.ndarray, parents: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Add the values of all nodes below to each node, the deepest first."""
    order = np.argsort(-depths, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        nodes = nodes[depths[nodes] > 0]
        np.add.at(values, parents[nodes], values[nodes])
    return values


def _count_members(shard: pd.DataFrame) -> pd.DataFrame:
    """The distinct prefixes of a shard with their members there."""
    nodes = shard.drop_duplicates(["high", "low"])
    table = NodeTable(nodes["high"].to_numpy(), nodes["low"].to_numpy())
    nodes = nodes.iloc[np.argsort(table.slots(nodes["high"].to_numpy(), nodes["low"].to_numpy()))].reset_index(drop=True)
    slots = table.slots(shard["high"].to_numpy(), shard["low"].to_numpy())
    ends = np.bincount(slots[shard["ends"].to_numpy()], minlength=len(table))
    parents = table.slots(nodes["parent_high"].to_numpy(), nodes["parent_low"].to_numpy())
    smallest = np.full(len(table), np.iinfo(np.int64).max)
    np.minimum.at(smallest, slots, shard["conv_id"].to_numpy())
    members = _add_up(ends.copy(), parents, nodes["depth"].to_numpy())
    return nodes.drop(columns=["ends", "conv_id"]).assign(shard_conv_id=smallest, shard_convs=members, shard_ends=ends)


def _sum_subtrees(shard: pd.DataFrame) -> pd.DataFrame:
    """What the nodes that belong to a shard add to themselves and to the nodes above them."""
    table = NodeTable(shard["high"].to_numpy(), shard["low"].to_numpy())
    nodes = shard.iloc[np.argsort(table.slots(shard["high"].to_numpy(), shard["low"].to_numpy()))].reset_index(drop=True)
    parents = table.slots(nodes["parent_high"].to_numpy(), nodes["parent_low"].to_numpy())
    depths, conv_ids = nodes["depth"].to_numpy(), nodes["conv_id"].to_numpy()
    own = (conv_ids == nodes["shard_conv_id"].to_numpy()).astype(np.int64)
    below = depths > 0
    children = np.bincount(parents[below], weights=own[below], minlength=len(table)).astype(np.int64)
    leaves = own * (nodes["n_ends"] == nodes["n_convs"]).to_numpy()
    saved = own * (nodes["n_convs"] - 1).to_numpy() * nodes["chars"].to_numpy()
    return pd.DataFrame({
        "conv_id": conv_ids, "depth": depths, "parent_conv_id": pd.Series(conv_ids[parents], dtype="Int64").where(below), "n_convs": nodes["n_convs"],
        "n_children": children, "n_leaves": _add_up(leaves, parents, depths), "saved_chars": _add_up(saved, parents, depths),
    })


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for each conversation and number of first turns, with the digest of those turns and of one turn less."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(text, role, F.lit(1)).alias("two"), F.length(text).cast("bigint").alias("chars")
    )
    # Turns that share a place stand by their hashes.
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "one", "two")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("bigint")).withColumn("is_last", F.lead("conv_id").over(order).isNull())
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = {"high": F.xxhash64("depth", "one"), "low": F.xxhash64("two", "depth")}
    digests: dict[str, Column] = {name: F.bit_xor(step).over(so_far) for name, step in steps.items()}
    below = placed.select(
        "conv_id", "depth", "chars", F.col("is_last").alias("ends"), *(d.alias(name) for name, d in digests.items()),
        *(d.bitwiseXOR(steps[name]).alias(f"parent_{name}") for name, d in digests.items()),
    )
    spoken = hashed.select("conv_id").distinct().withColumn("ends", F.lit(False))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct().join(spoken, "conv_id", "left_anti")
        spoken = spoken.union(silent.withColumn("ends", F.lit(True)))
    zero = F.lit(0).cast("bigint")
    root = spoken.select("conv_id", zero.alias("depth"), zero.alias("chars"), "ends", *(zero.alias(c) for c in ("high", "low", "parent_high", "parent_low")))
    return below.unionByName(root)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all conversations, and the node at which each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns
    stand in the order of ``turn``, a null first; rows that share a turn stand in a
    fixed order and all stay. A null role or text is an empty one, and rows without
    ``conv_id`` are left out. ``conversations`` may name conversations by ``conv_id``
    that have no turns; they end at the root. No conversations give no nodes.

    A node is a sequence of first turns; its members are the conversations that
    begin with it. The first table has per node ``conv_id`` (smallest member),
    ``depth`` (number of turns), which tell nodes apart, ``parent_conv_id`` (null for
    the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in
    its subtree) and ``saved_chars`` (characters that the subtree's nodes save by
    being kept once). The second has ``member, conv_id, depth``.
    """
    paths = materialise(_prefixes(turns, conversations))
    shards = max(1, -(-paths.count() // TURNS_PER_SHARD))
    keys = "high bigint, low bigint, parent_high bigint, parent_low bigint, depth bigint, chars bigint"
    counts = f"{keys}, shard_conv_id bigint, shard_convs bigint, shard_ends bigint"
    names = [field.split()[0] for field in counts.split(", ")]
    dealt = paths.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"))
    in_shard = materialise(dealt.applyInPandas(lambda key, rows: _count_members(rows)[names].assign(shard=key[0]), f"{counts}, shard bigint"))
    # A node belongs to the shard of its smallest member, where all nodes above it are known too.
    nodes = in_shard.groupBy("high", "low").agg(
        F.min("shard_conv_id").alias("conv_id"), F.sum("shard_convs").alias("n_convs"), F.sum("shard_ends").alias("n_ends")
    )
    nodes = materialise(nodes)
    sums = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_chars bigint"
    parts = in_shard.join(nodes, ["high", "low"]).groupBy("shard").applyInPandas(_sum_subtrees, sums)
    trie = parts.groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"),
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_chars")),
    )
    ends = paths.where("ends").select(F.col("conv_id").alias("member"), "depth", "high", "low")
    return trie, ends.join(nodes.select("high", "low", "conv_id"), ["high", "low"]).select("member", "conv_id", "depth")
