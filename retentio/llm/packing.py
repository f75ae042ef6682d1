"""Packing of token sequences by linear grouping, configurations and best fit."""

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentio.llm.encoding import WordEncoder
from retentio.llm.workers import gives_memory_back
from retentio.sources.storage import materialise

CAPACITY = 4096
# Lengths above this share of the capacity are planned by configurations, the others fill the gaps.
LARGE_SHARE = 1 / 8
GROUPS = 24
MAX_PRICING_ROUNDS = 400
# Each length's pieces are numbered in so many lots, so that a very common length is no single task.
LOTS = 1024
# Bits for the number of a piece among those of its length; the length takes those above.
NUMBER_BITS = 48
PIECES = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()})


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """Encode documents and cut only those longer than ``capacity`` into pieces of that length, the last one shorter.

    Each document ends with ``end_id``; a null or blank text has only that.
    Returns ``doc_id, piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids_crc32`` (CRC-32 of the ids as little-endian unsigned 32-bit integers).
    """

    @gives_memory_back
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), PIECES)], schema=PIECES)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, schema)


class PackingPlan:
    """Where the pieces of each length go, planned from the number of pieces per length alone.

    Sequences with equal contents form a block: a number of sequences, the free
    room in each and the lengths in it. The plan's size depends on the capacity,
    not on the number of pieces.
    """

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.blocks: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
        self._pack_large(int(capacity * LARGE_SHARE))
        for length in range(capacity, 0, -1):
            self._best_fit(length)

    def _add(self, n: int, lengths: tuple[int, ...]) -> None:
        if n:
            self.blocks.setdefault(self.capacity - sum(lengths), []).append((n, lengths))

    def _pack_large(self, least: int) -> None:
        large = self.left.copy()
        large[: least + 1] = 0
        if not large.sum():
            return
        # Groups of equal numbers of pieces; each group's longest piece stands for all of it.
        total = np.cumsum(large)
        marks = np.unique(np.searchsorted(total, np.ceil(total[-1] * np.arange(1, GROUPS + 1) / GROUPS)))
        needs = np.diff(total[marks], prepend=0)
        lows = np.append(0, marks[:-1]) + 1
        for pattern, times in _configurations(marks, needs, self.capacity):
            self._substitute(pattern, times, lows, marks)

    def _substitute(self, pattern: np.ndarray, times: int, lows: np.ndarray, marks: np.ndarray) -> None:
        """Fill ``times`` sequences with actual lengths of the pattern's groups, the longest of each first."""
        groups = np.repeat(np.arange(len(marks)), pattern)[::-1]
        while times > 0:
            chosen = []
            for k, group in enumerate(groups):
                # The last place takes whatever piece fills it best, from any group.
                low, high = (lows[group], marks[group]) if k < len(groups) - 1 else (1, self.capacity - sum(chosen))
                lengths = np.flatnonzero(self.left[low : high + 1])[: -len(chosen) - 2 : -1] + low
                free = [n for n in lengths.tolist() if self.left[n] > chosen.count(n)]
                if not free:
                    return
                chosen.append(free[0])
            n = min([times, *(int(self.left[c]) // chosen.count(c) for c in set(chosen))])
            for c in chosen:
                self.left[c] -= n
            self._add(n, tuple(chosen))
            times -= n

    def _best_fit(self, length: int) -> None:
        """Put the remaining pieces of one length where they leave the least room, or else into new sequences."""
        while self.left[length]:
            room = min((r for r in self.blocks if r >= length), default=None)
            n, lengths = (int(self.left[length]), ()) if room is None else self.blocks[room].pop()
            room = self.capacity if room is None else room
            if room in self.blocks and not self.blocks[room]:
                del self.blocks[room]
            each = min(room // length, int(self.left[length]))
            filled = min(n, int(self.left[length]) // each)
            self._add(filled, lengths + (length,) * each)
            self.left[length] -= filled * each
            if lengths:
                self._add(n - filled, lengths)

    def slots(self) -> pd.DataFrame:
        """Places ``length, first, n, sequence, offset``: the pieces numbered ``first`` to ``first + n - 1`` of a length go to one sequence each, from ``sequence`` on."""
        used = np.zeros(self.capacity + 1, dtype=np.int64)
        rows, sequence = [], 0
        for blocks in self.blocks.values():
            for n, lengths in blocks:
                offset = 0
                for length in lengths:
                    rows.append((length, int(used[length]), n, sequence, offset))
                    used[length] += n
                    offset += length
                sequence += n
        return pd.DataFrame(rows, columns=["length", "first", "n", "sequence", "offset"]).sort_values(["length", "first"], ignore_index=True)


def _configurations(sizes: np.ndarray, needs: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns of a few sizes and how often to use each, so that few sequences cover the needs.

    Column generation: the linear programme over all patterns is solved with
    only those in use, and a knapsack over its prices finds a better pattern
    until there is none. Numbers of uses are rounded down; what is left over
    goes to best fit.
    """
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(MAX_PRICING_ROUNDS):
        inverse = np.linalg.inv(basis)
        prices = np.ones(len(sizes)) @ inverse
        column = _best_pattern(sizes, prices, capacity)
        if prices @ column <= 1 + 1e-7:
            break
        uses, change = inverse @ needs, inverse @ column
        ratios = np.where(change > 1e-9, np.maximum(uses, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratios))] = column
    uses = np.floor(np.maximum(np.linalg.inv(basis) @ needs, 0) + 1e-9).astype(int)
    return [(basis[:, i].astype(int), int(uses[i])) for i in np.argsort(-(sizes @ basis))]


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The pattern of greatest price that fits, by dynamic programming over the room used."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    smallest = int(sizes.min())
    for room in range(smallest, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        gains = worth[room - sizes[:fits]] + prices[:fits]
        best = int(np.argmax(gains))
        if gains[best] > worth[room - 1]:
            worth[room], last[room] = gains[best], best
        else:
            worth[room] = worth[room - 1]
    column, room = np.zeros(len(sizes)), capacity
    while room >= smallest:
        if last[room] < 0:
            room -= 1
        else:
            column[last[room]] += 1
            room -= int(sizes[last[room]])
    return column


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``, few sequences in all.

    Offsets have no gaps from 0 on. Every row gets its own place, repeated rows and rows
    without ``doc_id`` too. No rows give no rows. Only the number of pieces per length, at
    most ``capacity`` numbers, reaches the driver.
    """
    pieces = materialise(pieces)
    lot = pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(LOTS)))
    sizes = materialise(lot.groupBy("length", "lot").agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "lot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lot_first"))
    in_lot = Window.partitionBy("length", "lot").orderBy("doc_id", "piece")
    ranked = lot.withColumn("rank", F.row_number().over(in_lot) - 1).join(firsts, ["length", "lot"])
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = PackingPlan(counts, capacity).slots()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Length and number in one integer, in the order of the slots.
        key = lambda length, number: (length.to_numpy(dtype=np.int64) << NUMBER_BITS) + number.to_numpy(dtype=np.int64)
        starts = key(slots["length"], slots["first"])
        for batch in batches:
            slot = slots.iloc[np.searchsorted(starts, key(batch["length"], batch["number"]), side="right") - 1]
            sequence = slot["sequence"].to_numpy() + batch["number"].to_numpy() - slot["first"].to_numpy()
            yield batch.drop(columns="number").assign(sequence_id=sequence, offset=slot["offset"].to_numpy())

    kept = ranked.select(*pieces.columns, (F.col("rank") + F.col("lot_first")).alias("number"))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return kept.mapInPandas(place, schema)
