"""Token ids of a corpus in files of directly addressable codes.

An id is cut into 8-bit chunks, the lowest first. Level 0 holds the first chunk
of every id; level k the next chunk of those ids that need it. A bitmap per
level says which ids go on, and a rank directory counts its set bits before
every block, so any single id is read from a few bytes per level.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentio.llm.encoding import lasting_encoder
from retentio.llm.workers import gives_memory_back
from retentio.operators.joins import broadcast_if_small

CHUNK_BITS = 8
LEVELS = 4
# Bits of a bitmap between two entries of its rank directory.
RANK_BITS = 512
# A segment is closed when it holds this many ids; a longer document has one for itself.
SEGMENT_IDS = 1 << 20
SEGMENT_SCHEMA = (
    "part int, segment int, doc_ids binary, lengths binary, n_ids bigint, "
    "chunks array<binary>, continues array<binary>, ranks array<binary>"
)
SEGMENT = pa.schema({
    "part": pa.int32(), "segment": pa.int32(), "doc_ids": pa.binary(), "lengths": pa.binary(), "n_ids": pa.int64(),
    "chunks": pa.list_(pa.binary()), "continues": pa.list_(pa.binary()), "ranks": pa.list_(pa.binary()),
})


@dataclass
class AddressableCodes:
    """Unsigned 32-bit integers, each readable on its own."""

    chunks: list[np.ndarray]
    continues: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def encode(cls, ids: np.ndarray) -> "AddressableCodes":
        chunks, continues, ranks = [], [], []
        rest = ids.astype("<u4")
        for _ in range(LEVELS):
            chunks.append((rest & 0xFF).astype(np.uint8))
            rest = rest >> CHUNK_BITS
            more = rest > 0
            bits = np.packbits(more, bitorder="little")
            bits = np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))
            counts = np.bitwise_count(bits.reshape(-1, RANK_BITS // 8)).sum(axis=1, dtype=np.int64)
            continues.append(bits)
            ranks.append((np.cumsum(counts) - counts).astype("<u4"))
            rest = rest[more]
            if not len(rest):
                break
        return cls(chunks, continues, ranks)

    def __getitem__(self, i: int) -> int:
        """One id, from one chunk, one bit and one block's bit count per level."""
        value = 0
        for level, (chunk, bits, rank) in enumerate(zip(self.chunks, self.continues, self.ranks)):
            value |= int(chunk[i]) << (CHUNK_BITS * level)
            if not bits[i // 8] >> (i % 8) & 1:
                break
            block = i // RANK_BITS
            before = bits[block * RANK_BITS // 8 : i // 8]
            inside = int(np.bitwise_count(before).sum()) + (int(bits[i // 8]) & ((1 << i % 8) - 1)).bit_count()
            i = int(rank[block]) + inside
        return value

    def decode(self) -> np.ndarray:
        """All ids at once."""
        ids = np.zeros(0, dtype="<u4")
        for chunk, bits in zip(self.chunks[::-1], self.continues[::-1]):
            higher, ids = ids, chunk.astype("<u4")
            more = np.unpackbits(bits, count=len(chunk), bitorder="little").astype(bool)
            ids[more] |= higher << CHUNK_BITS
        return ids

    @classmethod
    def from_row(cls, row) -> "AddressableCodes":
        kinds = (("chunks", np.uint8), ("continues", np.uint8), ("ranks", "<u4"))
        return cls(*([np.frombuffer(b, dtype=kind) for b in row[name]] for name, kind in kinds))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Encode the texts of ``docs`` and write their ids under ``path`` in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null or blank text has only that.
    Documents without an id come first, and rows that share an id stand by
    text; other columns are ignored. The files are Parquet, one row per
    segment, so any store that Spark writes to can hold them, and a lost task
    leaves nothing behind.
    """

    @gives_memory_back
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = lasting_encoder(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        number, part, held, doc_ids, size = 0, 0, [], [], 0

        def close() -> pa.RecordBatch:
            codes = AddressableCodes.encode(np.frombuffer(b"".join(held), dtype="<u4"))
            as_bytes = lambda arrays: [a.tobytes() for a in arrays]
            return pa.RecordBatch.from_pylist([{
                "part": part, "segment": number, "doc_ids": np.array(doc_ids, dtype="<i8").tobytes(),
                "lengths": np.array([len(h) // 4 for h in held], dtype="<i8").tobytes(), "n_ids": size,
                "chunks": as_bytes(codes.chunks), "continues": as_bytes(codes.continues), "ranks": as_bytes(codes.ranks),
            }], schema=SEGMENT)

        for batch in batches:
            part = batch["part"][0].as_py() if len(batch) else part
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                held.append(ids + end)
                doc_ids.append(doc_id)
                size += len(held[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield close()
                    number, held, doc_ids, size = number + 1, [], [], 0
        if held:
            yield close()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


# Stands for a missing document id in the files.
NO_ID = -(1 << 63)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``token_ids`` (binary, little-endian unsigned 32-bit)."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                lengths = np.frombuffer(row["lengths"], dtype="<i8")
                ends = np.cumsum(lengths)
                raw = AddressableCodes.from_row(row).decode().tobytes()
                starts = ends - lengths
                yield pd.DataFrame({
                    "doc_id": np.frombuffer(row["doc_ids"], dtype="<i8"), "start": row["before"] + starts, "n_tokens": lengths,
                    "token_ids": [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())],
                })

    files = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # Ids before a segment: those of earlier parts, of which there are as many as write tasks, and of its own part.
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier("part")), F.lit(0)).alias("parts_before"))
    sizes = files.select("part", "segment", F.coalesce(F.sum("n_ids").over(earlier("part", "segment")), F.lit(0)).alias("part_before"))
    before = sizes.join(parts, "part").select("part", "segment", (F.col("parts_before") + F.col("part_before")).alias("before"))
    docs = files.join(broadcast_if_small(before), ["part", "segment"]).mapInPandas(documents, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")
    return docs.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


