"""Ordered scans per key that survive a hot key.

Sessionising subscriptions needs, per customer and in time order, the
previous row and running counts. A plain window partitioned by customer
sends all of one customer's rows to one task; a single reseller account
holding a third of the data would then run in one task.

:class:`OrderedScan` splits the rows of every *hot* key (more than
``rows_per_chunk`` rows) into consecutive chunks of about ``rows_per_chunk`` rows
each, and runs the window per ``(key, chunk)``. Only the first row of a chunk
needs the last row of the chunk before it, and only running totals need
the totals of earlier chunks; both come from a small per-chunk summary,
which has one row per hot chunk, joined back on ``(key, chunk)``.

Chunks are ranges of the whole order: the timestamp (nulls last), then the
tie-break column. So a key is split even where all of its rows share one
timestamp or have none. Keys below the threshold keep a single chunk and need no
summary at all; their rows are shuffled once, on ``(key, chunk)``, and keep that
partitioning through the whole scan.

Finding the hot keys is a small aggregation, but it reads the input once
more. Callers that know a cheap upper bound of rows per key (for
subscriptions: payment lines per customer, read from one column of the
raw export) pass it as ``key_bound``; when no key's bound exceeds the
threshold, the exact statistics are skipped altogether.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.sources.storage import cut_lineage

# Rows of one key above which its scan is split into chunks of about this size.
DEFAULT_ROWS_PER_CHUNK = 1_000_000
# Hot-key statistics are broadcast up to this many keys, else shuffled.
MAX_BROADCAST_HOT_KEYS = 100_000

CHUNK = "_chunk"
HOT = "_hot"


class OrderedScan:
    """Previous-row and running-total columns per ``key``, ordered by ``ts`` (nulls last) then ``tie``."""

    def __init__(self, df: DataFrame, key: str, ts: str, tie: str,
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, key_bound: DataFrame | None = None):
        self.key, self.ts, self.tie = key, ts, tie
        if key_bound is not None and key_bound.where(F.col("rows") > rows_per_chunk).limit(1).count() == 0:
            self.df, self.split = _single_chunk(df), False
        else:
            self.df, self.split = _assign_chunks(df, key, ts, tie, rows_per_chunk)

    # -- helpers ---------------------------------------------------------
    def _partition(self):
        return [self.key, CHUNK] if self.split else [self.key]

    def _window(self):
        return Window.partitionBy(*self._partition()).orderBy(
            F.col(self.ts).asc_nulls_last(), F.col(self.tie).asc()
        )

    def _order_key(self) -> Column:
        # Larger means later: null timestamps sort after every real one.
        return F.struct(F.col(self.ts).isNull(), F.col(self.ts), F.col(self.tie))

    def _chunk_window(self, frame_end=None):
        w = Window.partitionBy(self.key).orderBy(CHUNK)
        return w.rowsBetween(Window.unboundedPreceding, frame_end) if frame_end is not None else w

    # -- scans -----------------------------------------------------------
    def with_previous(self, columns, prefix: str = "prev_") -> "OrderedScan":
        """Add ``prefix + c`` holding column ``c`` of the previous row of the same key."""
        w = self._window()
        df = self.df.withColumn("_prev", F.lag(F.struct(*[F.col(c) for c in columns])).over(w))
        if self.split:
            df = df.withColumn("_rn", F.row_number().over(w))
            last = (
                df.where(F.col(HOT))
                .groupBy(self.key, CHUNK)
                .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), self._order_key()).alias("_last"))
            )
            boundary = last.select(
                self.key, CHUNK, F.lag("_last").over(self._chunk_window()).alias("_chunk_prev")
            )
            df = (
                df.join(boundary, [self.key, CHUNK], "left")
                .withColumn("_prev", F.when(F.col("_rn") == 1, F.col("_chunk_prev")).otherwise(F.col("_prev")))
                .drop("_rn", "_chunk_prev")
            )
        for c in columns:
            df = df.withColumn(prefix + c, F.col("_prev").getField(c))
        self.df = df.drop("_prev")
        return self

    def with_running(self, flag: str, count_col: str, carry: Column | None = None,
                     carry_col: str | None = None) -> "OrderedScan":
        """Add the running count of true ``flag`` values, and optionally the last non-null ``carry`` so far."""
        w = self._window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        flag_n = F.col(flag).cast("long")
        df = self.df.withColumn(count_col, F.sum(flag_n).over(w))
        if carry is not None:
            df = df.withColumn("_carry_value", carry)
            df = df.withColumn(carry_col, F.last("_carry_value", ignorenulls=True).over(w))
        if self.split:
            aggs = [F.sum(flag_n).alias("_chunk_count")]
            if carry is not None:
                aggs.append(
                    F.max_by(
                        F.col("_carry_value"),
                        F.when(F.col("_carry_value").isNotNull(), self._order_key()),
                    ).alias("_chunk_carry")
                )
            summary = df.where(F.col(HOT)).groupBy(self.key, CHUNK).agg(*aggs)
            before = self._chunk_window(-1)
            cols = [self.key, CHUNK, F.sum("_chunk_count").over(before).alias("_count_before")]
            if carry is not None:
                cols.append(F.last("_chunk_carry", ignorenulls=True).over(before).alias("_carry_before"))
            df = df.join(summary.select(*cols), [self.key, CHUNK], "left").withColumn(
                count_col, F.col(count_col) + F.coalesce(F.col("_count_before"), F.lit(0))
            )
            if carry is not None:
                df = df.withColumn(carry_col, F.coalesce(F.col(carry_col), F.col("_carry_before")))
            df = df.drop("_count_before", *(["_carry_before"] if carry is not None else []))
        if carry is not None:
            df = df.drop("_carry_value")
        self.df = df
        return self

    def with_columns(self, **exprs) -> "OrderedScan":
        """Add row-local columns between scans (they keep the partitioning)."""
        for name, e in exprs.items():
            self.df = self.df.withColumn(name, e)
        return self

    def result(self) -> DataFrame:
        return self.df.drop(CHUNK, HOT)


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """``(key, rows)``: rows per key but null, an upper bound usable as ``key_bound``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def _single_chunk(df: DataFrame) -> DataFrame:
    return df.withColumn(CHUNK, F.lit(0).cast("long")).withColumn(HOT, F.lit(False))


def _assign_chunks(df: DataFrame, key: str, ts: str, tie: str, rows: int):
    """Tag rows with ``(_chunk, _hot)``; returns the tagged frame and whether any key is split."""
    df = cut_lineage(df)  # read for the statistics, the chunk summaries and the result
    hot = cut_lineage(rows_per_key(df, key).where(F.col("rows") > rows))
    hot_keys, hot_rows = hot.agg(F.count(F.lit(1)), F.sum("rows")).first()
    if hot_keys == 0:
        return _single_chunk(df), False
    side = F.broadcast(hot.select(key)) if hot_keys <= MAX_BROADCAST_HOT_KEYS else hot.select(key)
    in_order = df.join(side, key, "left_semi").repartitionByRange(
        math.ceil(hot_rows / rows), F.col(key), F.col(ts).isNull(), F.col(ts), F.col(tie)
    )
    # The chunks are stored with their rows, as a repeated stage could cut the ranges elsewhere.
    chunks = cut_lineage(in_order.withColumn(CHUNK, F.spark_partition_id().cast("long")).withColumn(HOT, F.lit(True)))
    return _single_chunk(df.join(side, key, "left_anti")).unionByName(chunks), True
