"""Near-duplicate texts by SimHash fingerprints and Burkhard-Keller trees."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.components import connected_components
from retentio.sources.storage import materialise

BITS = 64
HASH_SEED = 42
# Hashes summed at a time, so that a very long text needs no more memory than a short one.
HASHES_PER_SUM = 1 << 16
# Fingerprints in one tree; a shard above it is divided further.
SHARD_SIZE = 256


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are separated by ASCII white space, and A-Z are lower-cased. Each
    shingle votes once for every place it stands at. A bit is set when more
    than half of the votes set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][: max(1, len(words) - shingle_words + 1)]
    stops = (ends - 1)[min(shingle_words, len(words)) - 1 :].tolist()
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), HASHES_PER_SUM):
        part = slice(at, at + HASHES_PER_SUM)
        hashes = np.array(
            [xxhash.xxh64_intdigest(flat[i:j], HASH_SEED) for i, j in zip(starts[part], stops[part])], dtype="<u8"
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<i8")[0])


class BKTree:
    """Integers under Hamming distance; a child's edge is its distance to the parent."""

    def __init__(self):
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        self.values.append(value)
        self.children.append({})
        place, new = 0, len(self.values) - 1
        while place != new:
            distance = (self.values[place] ^ value).bit_count()
            place = self.children[place].setdefault(distance, new)

    def within(self, value: int, radius: int) -> list[int]:
        """Places of all values at most ``radius`` bits away."""
        found, open_places = [], [0] if self.values else []
        while open_places:
            place = open_places.pop()
            distance = (self.values[place] ^ value).bit_count()
            if distance <= radius:
                found.append(place)
            edges = self.children[place]
            open_places += [edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges]
        return found


def _finer_masks(mask: int, parts: int) -> list[int]:
    """``mask`` with one of ``parts`` stretches of its free bits added, for each stretch."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _shards(codes: DataFrame, radius: int) -> DataFrame:
    """Shards ``mask, key`` of fingerprints that agree in the bits of ``mask``.

    Two fingerprints that differ in at most ``radius`` bits agree in one of
    ``radius + 1`` stretches of bits, so they meet in a shard. A shard with too
    many members is replaced by shards that agree in one more stretch, for which
    the same holds; equal fingerprints were merged before, so this ends.
    """
    spark, parts = codes.sparkSession, radius + 1
    masks = _finer_masks(0, parts)
    key = F.col("code").bitwiseAND(F.col("mask")).alias("key")
    rows = codes.select("code", "node", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    rows, done = rows.select("code", "node", "mask", key), None
    while True:
        crowded = materialise(rows.groupBy("mask", "key").count().where(F.col("count") > SHARD_SIZE).drop("count"))
        small = rows.join(crowded, ["mask", "key"], "left_anti").select("code", "node", "mask", "key")
        done = small if done is None else done.unionByName(small)
        if crowded.isEmpty():
            return done
        used = {r.mask for r in crowded.select("mask").distinct().collect()}
        finer = [(m, _signed(f)) for m in used for f in _finer_masks(m % (1 << BITS), parts)]
        finer = F.broadcast(spark.createDataFrame(finer, "mask bigint, finer bigint"))
        rows = rows.join(crowded, ["mask", "key"]).join(finer, "mask").select("code", "node", F.col("finer").alias("mask"))
        rows = materialise(rows.select("code", "node", "mask", key).distinct())


def _linked_in_trees(radius: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = []
            for codes, nodes in zip(batch["codes"], batch["nodes"]):
                tree, group = BKTree(), list(range(len(codes)))
                for i, code in enumerate(codes.astype(np.uint64).tolist()):
                    for j in tree.within(code, radius):
                        # One link joins two groups for good: the others would only repeat it.
                        if group[i] != group[j]:
                            ends.append((nodes[i], nodes[j]))
                            old, new = group[i], group[j]
                            group = [new if g == old else g for g in group]
                    tree.add(code)
            yield pd.DataFrame(ends, columns=["a", "b"], dtype="int64")

    return link


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts whose fingerprints are joined by steps of at most ``radius`` bits.

    Returns one row per input row: the id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id of the group. Null, empty and blank texts
    have fingerprint 0. Rows that repeat an id keep their own rows; a null id
    gets a group only through other rows with its fingerprint. No rows give no
    rows, and other columns of the input are ignored.

    Equal fingerprints are merged before the search, so a text copied any
    number of times costs one tree entry. Trees are built where their shard's
    members meet, not on the driver, whatever the size of the corpus.
    """
    simhash = F.pandas_udf(lambda texts: texts.map(lambda t: text_fingerprint(t, shingle_words)).astype("int64"), "bigint")
    prints = materialise(docs.select(F.col(id_column).cast("bigint").alias("node"), simhash(F.col(text_column)).alias("code")))
    codes = materialise(prints.where("node is not null").groupBy("code").agg(F.min("node").alias("node")))
    member = F.struct("code", "node")
    shards = (
        _shards(codes, radius).groupBy("mask", "key").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)
        .select(F.col("members.code").alias("codes"), F.col("members.node").alias("nodes"))
    )
    components = connected_components(shards.mapInPandas(_linked_in_trees(radius), "a bigint, b bigint"))
    groups = codes.join(components, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "code", "left").select(F.col("node").alias(id_column), F.col("code").alias("fingerprint"), "component_id")
