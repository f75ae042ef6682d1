"""Packing of token sequences into windows whose fill is solved by non-negative least squares.

Combinations of up to three lengths that fill a window exactly are enumerated,
and the number of times to use each is fitted to the histogram of lengths.
What the rounded solution leaves over is laid end to end and cut where a
window is full, so no window but the last needs padding.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentio.llm.encoding import lasting_encoder
from retentio.llm.workers import gives_memory_back
from retentio.sources.storage import materialise
from retentio.operators.joins import broadcast_if_small

WINDOW = 1024
# Bytes of text encoded at a time.
BYTES_PER_STEP = 1 << 23
MAX_STEPS = 2000
# The fit ends when a hundred steps improve it by less than this share of all pieces.
LEAST_GAIN = 1e-4
PIECES = pa.schema({
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
    "part": pa.int32(), "nth": pa.int64(), "ids": pa.binary(),
})
PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part int, nth bigint, ids binary"


def window_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Encode documents and cut them into full windows and a shorter rest.

    Each document ends with ``end_id``; a null or empty text has only that.
    Returns ``doc_id, start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (CRC-32 of the ids as little-endian unsigned 32-bit integers)
    and ``doc_tokens``. ``part, nth`` number the pieces of a length within one
    task, and ``ids`` holds the ids of rests, which may be cut again.
    """

    @gives_memory_back
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = lasting_encoder(tokenizer_path, BYTES_PER_STEP), np.array([end_id], dtype="<u4").tobytes()
        part, met = TaskContext.get().partitionId(), np.zeros(window + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids += end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    length = len(piece) // 4
                    rows.append((doc_id, at // 4, length, zlib.crc32(piece), len(ids) // 4, part, int(met[length]), piece if length < window else None))
                    met[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), PIECES)], schema=PIECES)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, PIECES_SCHEMA)


def window_combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All ways to fill ``window`` with two or three of ``lengths``: rows of three in descending order, a missing third is 0."""
    known = np.zeros(window + 1, dtype=bool)
    known[lengths] = True
    known[0] = True
    first, second = np.meshgrid(lengths, lengths, indexing="ij")
    third = window - first - second
    fits = (first >= second) & (second >= third) & (third >= 0)
    found = np.stack([first[fits], second[fits], third[fits]], axis=1)
    return found[known[found[:, 2]]]


def fit_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination, none below zero, so that the squared difference to the histogram is least.

    Accelerated projected gradient steps: each costs one pass over the
    combinations, which are never written out as a matrix.
    """
    total = histogram.sum()
    wanted = histogram / max(total, 1)
    uses = lambda x: np.bincount(combinations.ravel(), np.repeat(x, 3), minlength=len(histogram))
    ones = uses(np.ones(len(combinations)))
    ones[0] = 0
    # No step may be longer than the reciprocal of the largest curvature, which this bounds.
    step = 1 / ones[combinations].sum(axis=1).max(initial=1)
    x = ahead = np.zeros(len(combinations))
    pace, last = 1.0, np.inf
    for i in range(MAX_STEPS):
        over = uses(ahead) - wanted
        over[0] = 0
        moved = np.maximum(ahead - step * over[combinations].sum(axis=1), 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, x, pace = moved + (pace - 1) / faster * (moved - x), moved, faster
        if i % 100 == 99:
            gap = np.abs(over).sum()
            if last - gap < LEAST_GAIN:
                break
            last = gap
    return x * total


@dataclass
class WindowPlan:
    """Positions of all pieces in one line of windows, by length and number.

    ``slots`` has the columns ``length, first, origin, step``: the piece numbered
    ``first + k`` of a length begins at ``origin + k * step``. ``edges`` are the ends
    of the sequences that the last, partly filled window is split into, each of a
    power of two ids, so that they need no padding.
    """

    slots: pd.DataFrame
    edges: np.ndarray
    window: int

    @classmethod
    def solve(cls, counts: dict[int, int], window: int = WINDOW) -> "WindowPlan":
        left = np.zeros(window + 1, dtype=np.int64)
        for length, n in counts.items():
            left[length] = n
        used, rows, sequence = np.zeros_like(left), [], int(left[window])
        if sequence:
            rows.append((window, 0, 0, window))
            left[window] = 0
        combinations = window_combinations(np.flatnonzero(left), window)
        # Rounding the running sum keeps the total of neighbouring combinations, each of which may be used less than once.
        repeats = np.diff(np.floor(np.cumsum(fit_repeats(combinations, left)) + 0.5), prepend=0).astype(np.int64)
        for i in np.flatnonzero(repeats):
            lengths = [n for n in combinations[i].tolist() if n]
            n = min(int(repeats[i]), *(int(left[k]) // lengths.count(k) for k in lengths))
            at = sequence * window
            for length in lengths if n else ():
                rows.append((length, int(used[length]), at, window))
                used[length] += n
                left[length] -= n
                at += length
            sequence += n
        at = sequence * window
        for length in np.flatnonzero(left)[::-1].tolist():
            rows.append((length, int(used[length]), at, length))
            at += length * int(left[length])
        edges, end = [], at - at % window
        while end < at:
            end += 1 << (at - end).bit_length() - 1
            edges.append(end)
        slots = pd.DataFrame(rows, columns=["length", "first", "origin", "step"], dtype=np.int64)
        return cls(slots.sort_values(["length", "first"], ignore_index=True), np.array([at - at % window, *edges], dtype=np.int64), window)

    def places(self, length: np.ndarray, number: np.ndarray) -> pd.DataFrame:
        """Where the pieces go: ``row`` (index of the piece), ``skip`` (its ids before this cut), ``size, sequence_id, offset``."""
        starts = self.slots["length"].to_numpy() * (1 << 48) + self.slots["first"].to_numpy()
        slot = self.slots.iloc[np.searchsorted(starts, length * (1 << 48) + number, side="right") - 1]
        at = slot["origin"].to_numpy() + (number - slot["first"].to_numpy()) * slot["step"].to_numpy()
        row, end, found = np.arange(len(at)), at + length, []
        begin = at
        while len(row):
            tail = np.searchsorted(self.edges, at, side="right")
            opening = np.where(tail > 0, self.edges[np.maximum(tail, 1) - 1], at - at % self.window)
            closing = np.where(tail > 0, self.edges[np.minimum(tail, len(self.edges) - 1)], opening + self.window)
            stop = np.minimum(closing, end)
            sequence = np.where(tail > 0, self.edges[0] // self.window + tail - 1, at // self.window)
            found.append(pd.DataFrame({"row": row, "skip": at - begin, "size": stop - at, "sequence_id": sequence, "offset": at - opening}))
            more = stop < end
            row, at, begin, end = row[more], stop[more], begin[more], end[more]
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame(columns=["row", "skip", "size", "sequence_id", "offset"], dtype=np.int64)


def pack_windows(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Place the pieces of :func:`window_pieces` in sequences of ``window`` ids, with as few cuts as the fit allows.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``, a
    row for each piece after the last cuts. Offsets have no gaps from 0 on. Every
    sequence is full but for the last few, which hold a power of two ids each.
    Repeated rows and rows without ``doc_id`` get places like any other; no rows
    give no rows. Only the number of pieces per length, at most ``window`` numbers,
    reaches the driver.
    """
    pieces = materialise(pieces)
    sizes = materialise(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    plan = WindowPlan.solve({r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}, window)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = plan.places(batch["length"].to_numpy(), batch["number"].to_numpy())
            rows = batch.iloc[places["row"]].reset_index(drop=True)
            cut = places["size"] != rows["length"]
            yield rows.drop(columns="number").assign(
                start=rows["start"] + places["skip"], length=places["size"], ids_crc32=rows["ids_crc32"].astype("Int64").mask(cut),
                sequence_id=places["sequence_id"], offset=places["offset"], whole_length=rows["length"], skip=places["skip"],
            )

    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    numbered = pieces.join(broadcast_if_small(firsts), ["length", "part"]).select(*kept, "part", "nth", (F.col("before") + F.col("nth")).alias("number"))
    schema = ", ".join(f"{c} bigint" for c in kept) + ", part int, nth bigint, sequence_id bigint, offset bigint, whole_length bigint, skip bigint"
    placed = materialise(numbered.mapInPandas(place, schema))
    # Digests of pieces that were cut are taken anew from their ids.
    cut = broadcast_if_small(placed.where("ids_crc32 is null").drop("ids_crc32"))
    ids = pieces.select("part", "nth", F.col("length").alias("whole_length"), "ids")
    digest = F.crc32(F.expr("substring(ids, cast(4 * skip + 1 as int), cast(4 * length as int))"))
    result = [*kept, "sequence_id", "offset"]
    return placed.where("ids_crc32 is not null").select(*result).union(
        cut.join(ids, ["part", "nth", "whole_length"]).withColumn("ids_crc32", digest).select(*result)
    )
