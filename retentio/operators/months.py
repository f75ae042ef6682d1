"""Expansion of intervals into calendar months (one row per month)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import month_floor


def _one_month():
    return F.expr("INTERVAL 1 MONTH")


def expand_months(df: DataFrame, start: str = "start_ts", end: str = "end_ts", out: str = "month",
                  keep_empty: bool = False) -> DataFrame:
    """One row for every calendar month the interval touches, both ends included.

    15 January to 15 February gives two rows and a full year gives 13.
    Intervals whose end month precedes their start month, and intervals
    with a null end, give no row, or with ``keep_empty`` one row with a null month.
    """
    m0, m1 = month_floor(start), month_floor(end)
    explode = F.explode_outer if keep_empty else F.explode
    return df.withColumn(out, explode(F.when(m0 <= m1, F.sequence(m0, m1, _one_month()))))


def expand_month_starts(df: DataFrame, start: str = "start_ts", end: str = "end_ts", out: str = "month") -> DataFrame:
    """One row for every first day of a month inside the interval, compared at day precision.

    An interval containing no first-of-month gives one row, its start month.
    Intervals with a null date give nothing.
    """
    d0, d1 = F.col(start).cast("date"), F.col(end).cast("date")
    first = F.when(F.dayofmonth(d0) == 1, d0).otherwise(F.add_months(F.trunc(d0, "month"), 1))
    last = F.trunc(d1, "month")
    months = F.when(first <= last, F.sequence(first, last, _one_month())).otherwise(F.array(F.trunc(d0, "month")))
    return df.withColumn(out, F.explode(F.when(d0.isNotNull() & d1.isNotNull(), months)))
