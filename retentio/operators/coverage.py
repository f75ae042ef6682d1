"""Counting who is active at each point from the ends of their spans, without a row per point.

A span is a pair of whole numbers, both included, such as month indexes. What
a span costs does not depend on its length: one that ends in the year 9999 is
two change points like any other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def disjoint_spans(spans: Column | str) -> Column:
    """Cut an array of structs ``first, last`` into spans that cover the same points once each."""
    ordered = F.array_sort(spans)
    start = F.struct(F.lit(None).cast("int").alias("reach"), F.array().cast("array<struct<first:int,last:int>>").alias("found"))

    def extend(done: Column, span: Column) -> Column:
        # Before the first span the reach is null, which greatest() passes over.
        rest = F.struct(F.greatest(span["first"], done["reach"] + 1).alias("first"), span["last"].alias("last"))
        longer = F.struct(span["last"].alias("reach"), F.concat(done["found"], F.array(rest)).alias("found"))
        return F.when(span["last"] <= done["reach"], done).otherwise(longer)

    return F.aggregate(ordered, start, extend, lambda done: done["found"])


def count_covering(spans: DataFrame, keys: list[str], position: str, count: str, counted: Column | None = None) -> DataFrame:
    """Per group of ``keys`` and point: how many rows of ``spans`` (columns ``first, last``) cover it.

    Points that no row covers are left out. Rows where ``counted`` is false make
    a point appear but do not count. Each row adds one at its first point and takes
    it off behind its last; the running sum over the few points where
    something changes gives the counts of all points up to the next change.
    """
    counts = F.lit(1) if counted is None else counted.cast("int")
    change = lambda at, sign: F.struct(at.alias("_at"), F.lit(sign).alias("_rows"), (counts * sign).alias("_counted"))
    changes = spans.select(*keys, F.inline(F.array(change(F.col("first"), 1), change(F.col("last") + 1, -1))))
    sums = changes.groupBy(*keys, "_at").agg(F.sum("_rows").alias("_rows"), F.sum("_counted").alias("_counted"))
    order = Window.partitionBy(*keys).orderBy("_at")
    stretches = sums.select(
        *keys, "_at", F.lead("_at").over(order).alias("_next"), F.sum("_rows").over(order).alias("_rows"), F.sum("_counted").over(order).alias(count)
    ).where("_rows > 0")
    return stretches.select(*keys, F.explode(F.sequence(F.col("_at"), F.col("_next") - 1)).alias(position), count)
