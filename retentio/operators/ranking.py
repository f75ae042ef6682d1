"""Top-k per group and month spines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, partition_cols, order_cols, k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order_cols`` and number them from 1.

    Spark plans this as a per-partition group limit before the shuffle, so
    only ``k`` rows per group and partition travel.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def with_month_spine(df: DataFrame, horizon: int, out: str = "month_index") -> DataFrame:
    """One copy of every row for each month index 0..``horizon`` (a narrow explode, no join)."""
    return df.withColumn(out, F.explode(F.sequence(F.lit(0), F.lit(horizon))))
