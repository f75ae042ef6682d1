"""Calendar-cohort retention.

A customer's cohort is the month of their earliest order. Each cleaned
payment line covers every calendar month from its order month to its
expiry month, and a customer is *active* in a month covered by any of
their lines. Retention of a cohort at month index N is the number of its
customers active N months after the cohort month over those active in the
cohort month itself; a customer returning after a pause counts again at
the later index.

Scale notes: the expansion is narrow (``explode``); the customer-month
grouping folds lines map-side, so a customer with a third of all lines
contributes at most one row per calendar month to the shuffle; every later
table is small (cohorts x months, or values x cohorts x months).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions import (
    mean_of_rounded,
    month_floor,
    month_index,
    percent_half_even,
    revenue_band,
    text_label,
)
from retentio.functions.labels import DEFAULT_PSP
from retentio.operators.coverage import count_covering, disjoint_spans
from retentio.operators.joins import one_row_join
from retentio.operators.months import expand_months
from retentio.operators.ranking import top_per_group
from retentio.operators.stats import ValueCounts, describe, mean

# Months reported in cohort and segment summaries.
MILESTONES = (1, 3, 6, 12, 13, 18, 24, 25)
# Segment dimensions of the cohort model, in report order.
SEGMENT_DIMENSIONS = ("frequency", "source", "medium", "psp", "revenue_band")
# Smallest month-0 size of a cohort-value pair kept in segment retention.
MIN_SEGMENT_CELL = 10
# Smallest cohort counted in trend and headline means.
MIN_LARGE_COHORT = 50
# Smallest total month-0 size of a segment value in the segment summary.
MIN_SEGMENT_TOTAL = 50
# Months at which the best segment value is picked.
BEST_SEGMENT_MONTHS = (1, 6, 12, 24)
# Milestones shown in the segment leaderboard.
LEADERBOARD_MONTHS = (1, 6, 12, 18, 24)
# Labels of the revenue quartiles, lowest first.
QUARTILE_LABELS = ("Q1 (Bas)", "Q2 (Moyen-)", "Q3 (Moyen+)", "Q4 (Élevé)")

_ATTRIBUTES = ["line_no", "subscription_id", "frequency", "txn_type", "payment_origin", "psp",
               "source", "medium", "campaign", "revenue"]

CUSTOMER_MONTH_COLUMNS = ["customer_id", "month", "cohort", "month_index"] + _ATTRIBUTES


# Packing of the order key: days from 0001-01-01 times this, plus the line number, in a decimal of 38 digits.
_LINE_RANGE = "10000000000000000000"
_DAY_ORIGIN = "0001-01-01"


def customer_months(clean_lines: DataFrame) -> DataFrame:
    """One row per customer and calendar month covered by one of their cleaned lines.

    Where lines overlap, the attributes come from the line with the
    earliest order, then the lowest ``line_no``; exported copies and
    overlaps never add rows. ``month_index`` counts months from the cohort.

    Order day and line number make one decimal, of which every non-negative
    line number fits, so the winning line of a customer-month is found by a
    hash aggregation; its attributes are fetched by ``line_no``, a unique key.
    """
    cohorts = clean_lines.groupBy("customer_id").agg(month_floor(F.min("start_ts")).alias("cohort"))
    day = F.datediff(F.col("start_ts").cast("date"), F.lit(_DAY_ORIGIN).cast("date"))
    wide = F.lit(_LINE_RANGE).cast("decimal(20,0)")
    key = (day.cast("decimal(8,0)") * wide + F.col("line_no").cast("decimal(19,0)")).cast("decimal(38,0)")
    winners = (
        expand_months(clean_lines.select("customer_id", "start_ts", "end_ts", key.alias("_key")))
        .groupBy("customer_id", "month")
        .agg(F.min("_key").alias("_key"))
        .select("customer_id", "month", (F.col("_key") % wide).cast("long").alias("line_no"))
    )
    return winners.join(clean_lines.select(*_ATTRIBUTES), "line_no").join(cohorts, "customer_id").select(
        "customer_id", "month", "cohort", month_index("month", "cohort").alias("month_index"), *_ATTRIBUTES
    )


def _cells(counts: DataFrame, keys) -> DataFrame:
    """Attach each group's month-0 count and the rounded percent; drop groups without month 0."""
    w = Window.partitionBy(*keys)
    return (
        counts.withColumn(
            "initial_customers", F.max(F.when(F.col("month_index") == 0, F.col("active_customers"))).over(w)
        )
        .where(F.col("initial_customers").isNotNull())
        .withColumn("retention_pct", percent_half_even("active_customers", "initial_customers", 2))
    )


CELL_COLUMNS = ["cohort", "month_index", "initial_customers", "active_customers", "retention_pct"]


def cohort_retention(months: DataFrame) -> DataFrame:
    """Per cohort and month index: month-0 customers, active customers and the percent (2 decimals, ties to even).

    A month with nobody active has no row. Customer months are unique per
    customer and month, so a plain count is a distinct count.
    """
    return _cohort_cells(months.groupBy("cohort", "month_index").agg(F.count(F.lit(1)).alias("active_customers")))


def _cohort_cells(counts: DataFrame) -> DataFrame:
    return _cells(counts, ["cohort"]).select(*CELL_COLUMNS).orderBy("cohort", "month_index")


def cohort_retention_of_lines(clean_lines: DataFrame) -> DataFrame:
    """:func:`cohort_retention` straight from cleaned lines, in one scan, without a join and without a row per month.

    One aggregation gives each customer's first order month and the distinct
    pairs of order and expiry month, of which there are few however many lines
    a customer has. The pairs become spans that do not overlap, and a cohort is
    counted by the ends of its customers' spans.
    """
    order, expiry = (F.year(c) * 12 + F.month(c) - 1 for c in ("start_ts", "end_ts"))
    span = F.when(order <= expiry, F.struct(order.alias("first"), expiry.alias("last")))
    customers = clean_lines.groupBy("customer_id").agg(F.min(order).alias("_origin"), F.collect_set(span).alias("_spans"))
    spans = customers.select("_origin", F.inline(disjoint_spans("_spans")))
    since = spans.select(
        F.expr("make_date(_origin div 12, _origin % 12 + 1, 1)").alias("cohort"),
        (F.col("first") - F.col("_origin")).alias("first"), (F.col("last") - F.col("_origin")).alias("last"),
    )
    return _cohort_cells(count_covering(since, ["cohort"], "month_index", "active_customers"))


def segment_values(months: DataFrame, dimensions=SEGMENT_DIMENSIONS) -> DataFrame:
    """Unpivot customer months into ``(dimension, value)`` rows; null values form no segment."""
    values = {
        "frequency": F.col("frequency"),
        "payment_origin": F.col("payment_origin"),
        "source": F.col("source"),
        "medium": F.col("medium"),
        "psp": F.coalesce(F.col("psp"), F.lit(DEFAULT_PSP)),
        "revenue_band": revenue_band(F.coalesce(F.col("revenue"), F.lit(0))),
    }
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), values[d].alias("value")) for d in dimensions])
    )
    return (
        months.select("customer_id", "cohort", "month_index", pairs.alias("_p"))
        .select("customer_id", "cohort", "month_index", "_p.dimension", "_p.value")
        .where(F.col("value").isNotNull())
    )


SEGMENT_CELL_COLUMNS = ["dimension", "value"] + CELL_COLUMNS


def segment_retention(months: DataFrame, min_size: int = MIN_SEGMENT_CELL,
                      dimensions=SEGMENT_DIMENSIONS) -> DataFrame:
    """Cohort retention per value of each segment dimension.

    Membership is per month: a customer counts in the value held that
    month, so customers switching in can push a rate above 100. Pairs of
    value and cohort with fewer than ``min_size`` month-0 customers are
    dropped. All dimensions are counted in one aggregation.
    """
    counts = segment_values(months, dimensions).groupBy("dimension", "value", "cohort", "month_index").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return (
        _cells(counts, ["dimension", "value", "cohort"])
        .where(F.col("initial_customers") >= min_size)
        .select(*SEGMENT_CELL_COLUMNS)
    )


def origin_retention(months: DataFrame, min_size: int = MIN_SEGMENT_CELL) -> DataFrame:
    """Cohort retention per payment origin (web, apps, call centre, ...), as segment cells.

    The origin is the one line attribute the segment dimensions leave out;
    the same rules apply (membership per month, pairs below ``min_size``
    month-0 customers dropped).
    """
    return segment_retention(months, min_size, dimensions=("payment_origin",))


def best_segments(segment_cells: DataFrame, at=BEST_SEGMENT_MONTHS) -> DataFrame:
    """For each dimension and listed month, the value with the highest mean retention over cohorts."""
    agg = (
        segment_cells.where(F.col("month_index").isin(list(at)))
        .groupBy("dimension", "value", "month_index")
        .agg(
            mean_of_rounded("retention_pct").alias("mean_pct"),
            F.sum("initial_customers").alias("initial_total"),
        )
    )
    best = top_per_group(agg, ["dimension", "month_index"], [F.col("mean_pct").desc(), F.col("value").asc()], 1)
    return best.select("dimension", "month_index", "value", "mean_pct", "initial_total")


def retention_trend(cells: DataFrame, min_size: int = MIN_LARGE_COHORT) -> DataFrame:
    """Mean curve over cohorts of at least ``min_size`` customers, with summed counts."""
    return (
        cells.where(F.col("initial_customers") >= min_size)
        .groupBy("month_index")
        .agg(
            mean_of_rounded("retention_pct").alias("mean_pct"),
            F.sum("initial_customers").alias("initial_total"),
            F.sum("active_customers").alias("active_total"),
            F.count(F.lit(1)).alias("cohorts"),
        )
        .orderBy("month_index")
    )


def average_retention(cells: DataFrame) -> DataFrame:
    """Per month index, the unweighted mean of the rounded rates of the cohorts with a cell there."""
    return (
        cells.groupBy("month_index")
        .agg(mean_of_rounded("retention_pct").alias("mean_pct"), F.sum("initial_customers").alias("initial_total"))
        .orderBy("month_index")
    )


def _milestone(m: int):
    return F.max(F.when(F.col("month_index") == m, F.col("retention_pct"))).alias(f"retention_{m}m")


SUMMARY_COLUMNS = ["cohort", "cohort_size"] + [f"retention_{m}m" for m in MILESTONES] + ["months_observed"]


def cohort_summary(cells: DataFrame, milestones=MILESTONES) -> DataFrame:
    """One row per cohort: size, rate at each milestone (null without a cell), last month observed."""
    return (
        cells.groupBy("cohort")
        .agg(
            F.max("initial_customers").alias("cohort_size"),
            *[_milestone(m) for m in milestones],
            F.max("month_index").alias("months_observed"),
        )
        .orderBy("cohort")
    )


def segment_summary(segment_cells: DataFrame, min_total: int = MIN_SEGMENT_TOTAL) -> DataFrame:
    """Per segment value with at least ``min_total`` month-0 customers: unrounded mean rate at each milestone.

    Ranked within the dimension by month 24 (null as 0), ties by value;
    ``label`` is the value cut to 20 characters for display.
    """
    agg = segment_cells.groupBy("dimension", "value").agg(
        F.sum(F.when(F.col("month_index") == 0, F.col("initial_customers"))).alias("total_customers"),
        *[
            mean_of_rounded(F.when(F.col("month_index") == m, F.col("retention_pct"))).alias(f"retention_{m}m")
            for m in MILESTONES
        ],
    ).where(F.col("total_customers") >= min_total)
    w = Window.partitionBy("dimension").orderBy(
        F.coalesce(F.col("retention_24m"), F.lit(0.0)).desc(), F.col("value").asc()
    )
    return agg.select(
        "dimension", "value", text_label("value").alias("label"), "total_customers",
        *[f"retention_{m}m" for m in MILESTONES],
        F.row_number().over(w).cast("int").alias("rank"),
    )


def segment_leaderboard(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best values of each dimension from the segment summary."""
    return summary.where(F.col("rank") <= k).select(
        "dimension", "value", "rank", "total_customers", *[f"retention_{m}m" for m in LEADERBOARD_MONTHS]
    )


def revenue_quartile_retention(months: DataFrame, at: int = 12) -> DataFrame:
    """Month-``at`` over month-0 customers per revenue quartile of customer-month rows.

    Quartile edges are exact, linearly interpolated quantiles over all
    customer-month rows (missing revenue as 0); a quartile is right-closed
    and holds the minimum in the first, and with equal edges a row takes the
    lowest quartile that fits. Only the three edges reach the driver. No correlation is computed.
    """
    rev = F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    rows = months.withColumn("_rev", rev)
    edges = ValueCounts(rows, "_rev").quantiles()
    if edges is None:
        quartile = F.lit(None).cast("string")
    else:
        quartile = (
            F.when(F.col("_rev") <= F.lit(edges[0]), F.lit(QUARTILE_LABELS[0]))
            .when(F.col("_rev") <= F.lit(edges[1]), F.lit(QUARTILE_LABELS[1]))
            .when(F.col("_rev") <= F.lit(edges[2]), F.lit(QUARTILE_LABELS[2]))
            .otherwise(F.lit(QUARTILE_LABELS[3]))
        )
    return (
        rows.withColumn("quartile", quartile)
        .groupBy("quartile")
        .agg(
            F.count_if(F.col("month_index") == 0).alias("customers_m0"),
            F.count_if(F.col("month_index") == at).alias(f"customers_m{at}"),
            mean(F.coalesce(F.col("revenue"), F.lit(0))).alias("mean_revenue"),
        )
        .where(F.col("customers_m0") > 0)
        .select(
            "quartile", "customers_m0", f"customers_m{at}",
            (F.col(f"customers_m{at}") * F.lit(100.0) / F.col("customers_m0")).alias(f"retention_{at}m_pct"),
            "mean_revenue",
        )
        .orderBy("quartile")
    )


def retention_headline(months: DataFrame, cells: DataFrame, segment_cells: DataFrame,
                       min_size: int = MIN_LARGE_COHORT) -> DataFrame:
    """One row: customers, cohorts, dimensions with results, month range, mean rates at 1, 12 and 24."""
    large = F.col("initial_customers") >= min_size

    def mean_at(m):
        return mean_of_rounded(F.when(large & (F.col("month_index") == m), F.col("retention_pct"))).alias(f"mean_{m}m")

    a = months.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    b = cells.agg(F.count_distinct("cohort").alias("cohorts"), mean_at(1), mean_at(12), mean_at(24))
    c = segment_cells.agg(F.count_distinct("dimension").alias("dimensions"))
    return one_row_join(one_row_join(a, b), c).select(
        "customers", "cohorts", "dimensions", "first_month", "last_month", "mean_1m", "mean_12m", "mean_24m"
    )


def revenue_describe(months: DataFrame, approx: bool = False) -> DataFrame:
    """Count, mean, deviation, quartiles and range of customer-month revenue (missing as 0)."""
    rows = months.select(F.coalesce(F.col("revenue"), F.lit(0)).alias("revenue"))
    return describe(rows, "revenue", approx=approx)


def dataset_summary(clean_lines: DataFrame) -> DataFrame:
    """Lines, customers, first and last order month, and number of cohorts of the cleaned export."""
    a = clean_lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        month_floor(F.min("start_ts")).alias("first_month"),
        month_floor(F.max("start_ts")).alias("last_month"),
    )
    b = (
        clean_lines.groupBy("customer_id")
        .agg(month_floor(F.min("start_ts")).alias("cohort"))
        .agg(F.count_distinct("cohort").alias("cohorts"))
    )
    return one_row_join(a, b).select("lines", "customers", "first_month", "last_month", "cohorts")
