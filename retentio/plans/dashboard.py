"""Queries behind the retention dashboard, over cohort and segment cells.

Three different averages are kept apart on purpose:

* the *mean* curve averages rounded cohort rates over the cohorts that
  have a cell at a month (absent cells are skipped, so it reads high);
* the *pooled* curve divides summed active customers by the summed month-0
  size of every kept cohort (young cohorts still count in the base);
* the *weighted* curve weights each cohort's rate by its size, over the
  cohorts present that month.

Inputs here are small tables (cells), so these plans cost little.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions import mean_of_rounded, percent_half_even, round_ratio_half_even
from retentio.functions.dates import month_label
from retentio.functions.rates import hundredths
from retentio.operators.ranking import top_per_group, with_month_spine

# Last month index drawn on dashboard curves.
HORIZON = 25
# Cohort cut-off presets offered by the dashboard (first day of the month).
CUTOFF_PRESETS = ("2022-06-01", "2022-12-01", "2023-06-01", "2023-12-01")
DEFAULT_CUTOFF = CUTOFF_PRESETS[0]
# Number of segment values drawn per dimension on the pooled curve.
POOLED_TOP_VALUES = 3
# Fewest points a value needs before the segment chart draws its curve.
CHART_MIN_POINTS = 3
# Smallest total size of a value on the weighted curve and in the comparison.
MIN_CURVE_SIZE = 20
COMPARISON_MONTHS = (1, 12, 18, 24)
TABLE_MONTHS = (1, 3, 6, 12, 18, 24)


def _spine(spark, horizon: int) -> DataFrame:
    return spark.range(0, horizon + 1).select(F.col("id").cast("int").alias("month_index"))


def retention_curve(cells: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Months 0..horizon: mean of the cohort rates present (2 decimals) and how many cohorts."""
    agg = (
        cells.where(F.col("month_index").between(0, horizon))
        .groupBy("month_index")
        .agg(F.sum(hundredths("retention_pct")).alias("_h"), F.count(F.lit(1)).alias("_n"))
    )
    return (
        _spine(cells.sparkSession, horizon)
        .join(agg, "month_index", "left")
        .select(
            "month_index",
            round_ratio_half_even("_h", F.col("_n") * 100, 2).alias("mean_pct"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("cohorts"),
        )
        .orderBy("month_index")
    )


def cohort_curve(cells: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Every cohort's own rate for months 0..horizon, null where it has no cell."""
    grid = with_month_spine(cells.select("cohort").distinct(), horizon)
    rates = cells.where(F.col("month_index").between(0, horizon)).select("cohort", "month_index", "retention_pct")
    return grid.join(rates, ["cohort", "month_index"], "left").select(
        "cohort", "month_index", "retention_pct"
    ).orderBy("cohort", "month_index")


def valid_cells(segment_cells: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Cells usable on a curve: a positive month-0 size, a non-negative count, month within the horizon."""
    return segment_cells.where(
        (F.col("initial_customers") > 0)
        & (F.col("active_customers") >= 0)
        & (F.col("month_index") <= horizon)
    )


def pooled_segment_curve(segment_cells: DataFrame, up_to=None, k: int = POOLED_TOP_VALUES,
                         horizon: int = HORIZON, min_points: int = 0) -> DataFrame:
    """Pooled rate of the ``k`` largest values of each dimension, months 0..horizon.

    rate = 100 x active customers summed over the value's cells at the
    month / the value's summed month-0 size over **all** kept cohorts;
    capped at 100, 100 at month 0, 1 decimal ties to even, null where the
    value has no cell. ``up_to`` keeps only cohorts on or before that month,
    both for choosing values and for every sum. ``min_points`` drops values
    whose curve has fewer non-null points (the chart draws a value only with
    at least 3).
    """
    cells = valid_cells(segment_cells, horizon)
    if up_to is not None:
        if isinstance(up_to, str):
            up_to = datetime.date.fromisoformat(up_to)
        cells = cells.where(F.col("cohort") <= F.lit(up_to))
    base = (
        cells.where(F.col("month_index") == 0)
        .groupBy("dimension", "value")
        .agg(F.sum("initial_customers").alias("base_customers"))
    )
    top = top_per_group(base, ["dimension"], [F.col("base_customers").desc(), F.col("value").asc()], k)
    sums = cells.groupBy("dimension", "value", "month_index").agg(
        F.sum("active_customers").alias("_active"), F.count(F.lit(1)).alias("cohorts_present")
    )
    grid = with_month_spine(top.select("dimension", "value", "base_customers"), horizon)
    j = grid.join(sums, ["dimension", "value", "month_index"], "left")
    rate = (
        F.when(F.col("cohorts_present").isNull(), F.lit(None).cast("double"))
        .when(F.col("month_index") == 0, F.lit(100.0))
        .when(F.col("_active") >= F.col("base_customers"), F.lit(100.0))
        .otherwise(percent_half_even("_active", "base_customers", 1))
    )
    out = j.select(
        "dimension", "value", "month_index", rate.alias("rate_pct"),
        F.col("base_customers").cast("long").alias("base_customers"),
        F.coalesce(F.col("cohorts_present"), F.lit(0)).cast("long").alias("cohorts_present"),
    )
    if min_points > 0:
        # At most k values per dimension and horizon + 1 months: a small table.
        points = F.count("rate_pct").over(Window.partitionBy("dimension", "value"))
        out = out.withColumn("_points", points).where(F.col("_points") >= min_points).drop("_points")
    return out.orderBy("dimension", "value", "month_index")


def segment_curve_chart(segment_cells: DataFrame, up_to=None) -> DataFrame:
    """The pooled segment curve as the chart draws it: values with at least 3 points."""
    return pooled_segment_curve(segment_cells, up_to=up_to, min_points=CHART_MIN_POINTS)


def origin_curve(origin_cells: DataFrame) -> DataFrame:
    """The pooled curve of every payment origin that has a cell, not only of the largest."""
    every = pooled_segment_curve(origin_cells, k=origin_cells.select("value").distinct().count())
    return every.drop("dimension").withColumnRenamed("value", "payment_origin")


def weighted_segment_curve(segment_cells: DataFrame, min_size: int = MIN_CURVE_SIZE,
                           horizon: int = HORIZON) -> DataFrame:
    """Size-weighted rate per value over the cohorts present each month, 2 decimals.

    Values are kept when their month-0 sizes summed over **all** cells
    (every month counted) reach ``min_size``.
    """
    kept = (
        segment_cells.groupBy("dimension", "value")
        .agg(F.sum("initial_customers").alias("_total"))
        .where(F.col("_total") >= min_size)
        .select("dimension", "value")
    )
    sums = (
        segment_cells.where(F.col("month_index").between(0, horizon))
        .groupBy("dimension", "value", "month_index")
        .agg(
            F.sum(hundredths("retention_pct") * F.col("initial_customers")).alias("_wh"),
            F.sum("initial_customers").alias("_wi"),
        )
    )
    grid = with_month_spine(kept, horizon)
    return (
        grid.join(sums, ["dimension", "value", "month_index"], "left")
        .select(
            "dimension", "value", "month_index",
            round_ratio_half_even("_wh", F.col("_wi") * 100, 2).alias("weighted_pct"),
        )
        .orderBy("dimension", "value", "month_index")
    )


def segment_comparison(segment_cells: DataFrame, min_total: int = MIN_CURVE_SIZE) -> DataFrame:
    """Values with at least ``min_total`` month-0 customers: mean rate at 1, 12, 18 and 24 (0 if none)."""
    agg = segment_cells.groupBy("dimension", "value").agg(
        F.sum(F.when(F.col("month_index") == 0, F.col("initial_customers"))).alias("total_customers"),
        *[
            F.coalesce(
                mean_of_rounded(F.when(F.col("month_index") == m, F.col("retention_pct"))), F.lit(0.0)
            ).alias(f"retention_{m}m")
            for m in COMPARISON_MONTHS
        ],
    ).where(F.col("total_customers") >= min_total)
    w = Window.partitionBy("dimension").orderBy(F.col("retention_24m").desc(), F.col("value").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def portfolio_kpis(summary: DataFrame) -> DataFrame:
    """Number of cohorts, total customers, mean rate at months 1 and 24 over cohorts that have it."""
    return summary.agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.sum("cohort_size").cast("long").alias("total_customers"),
        mean_of_rounded("retention_1m").alias("mean_1m"),
        mean_of_rounded("retention_24m").alias("mean_24m"),
    )


def cohort_table(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest cohorts with size and rates at months 1, 3, 6, 12, 18 and 24."""
    return summary.orderBy("cohort").limit(n).select(
        "cohort", "cohort_size", *[f"retention_{m}m" for m in TABLE_MONTHS]
    )


def large_cohort_table(summary: DataFrame, min_size: int = 50, n: int = 15) -> DataFrame:
    """The ``n`` earliest cohorts of at least ``min_size`` customers, every milestone."""
    return summary.where(F.col("cohort_size") >= min_size).orderBy("cohort").limit(n)


ALL_COHORTS, ALL_COHORTS_LABEL = "all", "Moyenne de toutes les cohortes"


def cohort_choices(summary: DataFrame, choice: str | None = None, n: int = 10) -> DataFrame:
    """The summary table of the cohort page for every entry of its list, or for one ``choice``.

    ``all`` shows the ``n`` earliest cohorts, every other entry (``MM/YYYY``) its own
    cohort. Rows of an entry are numbered by date, which its labels do not sort by.
    An unknown entry gives no rows.
    """
    rates = [f"retention_{m}m" for m in TABLE_MONTHS]
    month = month_label("cohort")
    size = F.col("cohort_size").cast("string")
    single = summary.select(
        month.alias("choice"), F.concat(month, F.lit(" ("), size, F.lit(" clients)")).alias("choice_label"), F.lit(1).alias("position"),
        month.alias("cohort_label"), "cohort_size", *rates,
    )
    earliest = cohort_table(summary, n).withColumn("position", F.row_number().over(Window.orderBy("cohort")))
    every = earliest.select(
        F.lit(ALL_COHORTS).alias("choice"), F.lit(ALL_COHORTS_LABEL).alias("choice_label"), "position", month.alias("cohort_label"), "cohort_size", *rates
    )
    rows = every.union(single)
    return rows if choice is None else rows.where(F.col("choice") == choice)


def choice_curves(cells: DataFrame) -> DataFrame:
    """The curve behind every entry of the cohort list, months 0 to 25: ``choice, month_index, retention_pct``."""
    every = retention_curve(cells).select(F.lit(ALL_COHORTS).alias("choice"), "month_index", F.col("mean_pct").alias("retention_pct"))
    return every.union(cohort_curve(cells).select(month_label("cohort"), "month_index", "retention_pct"))
