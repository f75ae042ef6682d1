"""Forecast of active customers per cohort, from what was known at a cutoff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import month_floor, month_index
from retentio.operators.cleaning import clean_payment_lines
from retentio.plans.cohorts import cohort_retention_of_lines
from retentio.sources.storage import materialise

HORIZON = 12
# Cohorts up to this many months old lose customers at a pace of their own for each age; older ones share one.
OLDEST_AGE = 13
# Customers of the pooled pace that are mixed into each age's own, so that small cohorts don't decide it alone.
POOLED_CUSTOMERS = 50


def _outlook(cells: DataFrame, cutoff) -> DataFrame:
    """Per cohort before ``cutoff`` and month from it on: customers active just before, and those already paid for."""
    month = F.add_months("cohort", F.col("month_index"))
    ahead = F.array(*[F.when(month == F.add_months(cutoff, h), F.col("active_customers")).alias(str(h)) for h in range(HORIZON)])
    known = cells.where(F.col("cohort") < cutoff).select("cohort", F.when(month == F.add_months(cutoff, -1), F.col("active_customers")).alias("before"), ahead.alias("ahead"))
    sums = known.groupBy("cohort").agg(
        F.coalesce(F.max("before"), F.lit(0)).alias("before"), *[F.coalesce(F.max(F.col("ahead")[h]), F.lit(0)).alias(f"paid_{h}") for h in range(HORIZON)]
    )
    age = F.least(month_index(cutoff, "cohort"), F.lit(OLDEST_AGE)).alias("age")
    return sums.select("cohort", age, "before", F.posexplode(F.array(*[f"paid_{h}" for h in range(HORIZON)])).alias("ahead", "paid"))


def retention_forecast(payments: DataFrame, cutoff: str = "2024-01-01") -> DataFrame:
    """Expected and actual active customers of each cohort in the twelve months from ``cutoff`` on.

    Only lines exported before the cutoff are used for the forecast. It looks at the
    export as it stood a year earlier: how many of the customers active just before that
    day were active each month later, by age of the cohort. The same shares are applied to
    the customers active before the cutoff; customers who have already paid for a month are the
    least expected in it. Without a year of history the last count is repeated.
    ``actual_customers`` is null for months after the latest order month of the whole export.
    """
    day = F.lit(cutoff).cast("date")
    year_before = F.add_months(day, -HORIZON)
    cells_before = lambda end: cohort_retention_of_lines(clean_payment_lines(payments.where(F.col("exported_at") < end.cast("timestamp_ntz"))))
    known = materialise(cells_before(day))
    reached = known.select("cohort", month_index(F.add_months("cohort", F.col("month_index")), year_before).alias("ahead"), F.col("active_customers").alias("stayed"))
    past = materialise(
        _outlook(cells_before(year_before), year_before).join(reached, ["cohort", "ahead"], "left").groupBy("age", "ahead")
        .agg(F.sum("before").alias("before"), F.sum(F.coalesce("stayed", F.lit(0))).alias("stayed"))
    )
    pooled = past.groupBy("ahead").agg(F.try_divide(F.sum("stayed"), F.sum("before")).alias("pooled"))
    now = _outlook(known, day).join(F.broadcast(pooled), "ahead", "left").join(F.broadcast(past.withColumnRenamed("before", "past")), ["age", "ahead"], "left")
    pace = (F.coalesce("stayed", F.lit(0)) + F.col("pooled") * POOLED_CUSTOMERS) / (F.coalesce("past", F.lit(0)) + POOLED_CUSTOMERS)
    expected = F.greatest(F.col("before") * F.coalesce(pace, F.lit(1.0)), F.col("paid").cast("double"))
    lines = clean_payment_lines(payments)
    latest = F.lit(lines.agg(month_floor(F.max("start_ts"))).first()[0]).cast("date")
    month = F.add_months(day, F.col("ahead"))
    actual = cohort_retention_of_lines(lines).select("cohort", "month_index", "active_customers")
    return (
        now.select("cohort", month.alias("month"), month_index(month, "cohort").alias("month_index"), expected.alias("expected_customers"))
        .join(actual, ["cohort", "month_index"], "left")
        .select("cohort", "month", "month_index", "expected_customers", F.when(F.col("month") <= latest, F.coalesce("active_customers", F.lit(0))).cast("long").alias("actual_customers"))
    )
