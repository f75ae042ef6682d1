"""Descriptive statistics of one numeric column."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.sources.storage import materialise

# Quantiles reported by a description.
QUARTILES = (0.25, 0.5, 0.75)
# Accuracy of approximate quantiles: the rank error is at most n / accuracy.
APPROX_ACCURACY = 10_000


def mean(c: Column) -> Column:
    """The mean as a double; a decimal average would be rounded to a few places."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


STATISTICS = ["n", "mean", "stddev", "min", "q25", "median", "q75", "max"]


class ValueCounts:
    """The distinct values of a column with their counts, stored in ranges of values.

    Order statistics are exact and no task sees all values: the counts per range tell
    which range holds a rank, and only that range is sorted. A value that fills a third
    of the column is one row here. Nulls are left out.
    """

    def __init__(self, df: DataFrame, column: str):
        counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
        # The range is stored with the values, as a later run could cut them elsewhere.
        self.values = materialise(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()))
        self.ranges = self.values.groupBy("range").agg(F.sum("rows").alias("rows")).orderBy("range").collect()
        self.rows = sum(r.rows for r in self.ranges)

    def at_ranks(self, ranks) -> dict[int, float]:
        """The values at the given places, from 0, of the sorted column."""
        before, holding = 0, {}
        for r in self.ranges:
            inside = [rank for rank in ranks if before <= rank < before + r.rows]
            if inside:
                holding[r.range] = (before, inside)
            before += r.rows
        if not holding:
            return {}
        wanted = self.values.sparkSession.createDataFrame(
            [(part, start, rank) for part, (start, inside) in holding.items() for rank in set(inside)], "range int, start long, rank long"
        )
        upto = F.sum("rows").over(Window.partitionBy("range").orderBy("value"))
        placed = self.values.where(F.col("range").isin(list(holding))).withColumn("upto", upto).join(F.broadcast(wanted), "range")
        last = F.col("start") + F.col("upto")
        found = placed.where((F.col("rank") < last) & (F.col("rank") >= last - F.col("rows")))
        return {r.rank: r.value for r in found.select("rank", F.col("value").cast("double").alias("value")).collect()}

    def quantiles(self, shares=QUARTILES) -> list[float] | None:
        """Exact quantiles, interpolated linearly between neighbouring values; None without any value."""
        if not self.rows:
            return None
        places = [share * (self.rows - 1) for share in shares]
        found = self.at_ranks([whole for place in places for whole in (math.floor(place), math.ceil(place))])

        def between(place):
            low, high = found[math.floor(place)], found[math.ceil(place)]
            return low if low == high else (math.ceil(place) - place) * low + (place - math.floor(place)) * high

        return [between(place) for place in places]


def _exact_description(df: DataFrame, column: str) -> DataFrame:
    counts = ValueCounts(df, column)
    value, rows = F.col("value"), F.col("rows")
    total, least, most = counts.values.agg(F.sum(value * rows).cast("double"), F.min(value).cast("double"), F.max(value).cast("double")).first()
    average = total / counts.rows if counts.rows else None
    deviation = None
    if counts.rows > 1:
        squares = counts.values.agg(F.sum((value.cast("double") - F.lit(average)) ** 2 * rows)).first()[0]
        deviation = math.sqrt(squares / (counts.rows - 1))
    row = (counts.rows, average, deviation, least, *(counts.quantiles() or [None] * 3), most)
    return df.sparkSession.createDataFrame([row], "n long, " + ", ".join(f"{name} double" for name in STATISTICS[1:]))


def describe(df: DataFrame, column: str, approx: bool = False, prefix: str = "") -> DataFrame:
    """One row: n, mean, sample deviation, min, quartiles, max of ``column``.

    Exact quartiles interpolate linearly between order statistics, whatever the
    number of distinct values (see :class:`ValueCounts`). ``approx`` takes a single pass
    with ``percentile_approx`` (rank error at most n / 10,000) instead. The
    mean divides the sum on the column's own type (exact for decimals).
    """
    if approx:
        x = F.col(column).cast("double")
        out = df.agg(
            F.count(F.col(column)).alias("n"),
            mean(F.col(column)).alias("mean"),
            F.stddev_samp(x).alias("stddev"),
            F.min(x).alias("min"),
            F.percentile_approx(x, F.array(*[F.lit(p) for p in QUARTILES]), APPROX_ACCURACY).alias("_q"),
            F.max(x).alias("max"),
        ).select("*", *[F.col("_q")[i].alias(name) for i, name in enumerate(("q25", "median", "q75"))])
    else:
        out = _exact_description(df, column)
    return out.select(*[F.col(c).alias(prefix + c) for c in STATISTICS])
