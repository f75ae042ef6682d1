"""Customer journeys: runs of one customer's subscriptions without a long gap.

Customer order is ``start_ts`` ascending (nulls last), then
``subscription_id``. The gap of a subscription is measured from the
expiry of the *immediately previous* subscription in that order (not the
latest expiry so far), in whole days rounded down; a null gap or a gap at
or above the threshold starts a new journey. This rule is not a session
window (which would merge on the latest end), so it is written as an
ordered scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions import days_between, is_monthly, month_index, text_timestamp
from retentio.operators.ordered import DEFAULT_ROWS_PER_CHUNK, OrderedScan

# Gap in days that ends a journey: monthly plans, and every other plan.
MONTHLY_GAP_DAYS = 35
OTHER_GAP_DAYS = 90
# Gap of the journey rule that ignores the billing frequency.
FIXED_GAP_DAYS = 90


def _customers(subs: DataFrame) -> DataFrame:
    return subs.where(F.col("customer_id").isNotNull())


def subscription_gaps(subs: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                      key_bound: DataFrame | None = None) -> DataFrame:
    """Add ``prev_end_ts`` and ``gap_days``: the previous subscription's expiry and the days since.

    ``key_bound`` optionally bounds subscriptions per customer (see
    :class:`retentio.operators.ordered.OrderedScan`).
    """
    scan = OrderedScan(_customers(subs), "customer_id", "start_ts", "subscription_id", rows_per_chunk, key_bound)
    scan.with_previous(["end_ts"], prefix="prev_")
    return scan.result().withColumn("gap_days", days_between("prev_end_ts", "start_ts"))


def split_journeys(subs: DataFrame, threshold_days: Column,
                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, key_bound: DataFrame | None = None) -> DataFrame:
    """Number each customer's journeys.

    Adds ``prev_end_ts``, ``gap_days``, ``is_new_journey``, ``journey_no``
    (from 1 per customer), ``journey_id`` (``<customer>_<journey_no>``) and
    ``journey_start_ts`` (order date of the journey's first subscription,
    which is also its earliest). ``threshold_days`` is evaluated on the
    current row. Rows without a customer are dropped. ``key_bound``
    optionally bounds subscriptions per customer.
    """
    scan = OrderedScan(_customers(subs), "customer_id", "start_ts", "subscription_id", rows_per_chunk, key_bound)
    scan.with_previous(["end_ts"], prefix="prev_")
    gap = days_between("prev_end_ts", "start_ts")
    scan.with_columns(gap_days=gap)
    scan.with_columns(is_new_journey=F.col("gap_days").isNull() | (F.col("gap_days") >= threshold_days))
    scan.with_running(
        "is_new_journey", "journey_no",
        carry=F.when(F.col("is_new_journey"), F.col("start_ts")), carry_col="_journey_start",
    )
    return (
        scan.result()
        .withColumn(
            "journey_start_ts",
            F.when(F.col("is_new_journey"), F.col("start_ts")).otherwise(F.col("_journey_start")),
        )
        .drop("_journey_start")
        .withColumn(
            "journey_id",
            F.concat_ws("_", F.col("customer_id").cast("string"), F.col("journey_no").cast("string")),
        )
    )


def frequency_threshold(monthly_gap: int = MONTHLY_GAP_DAYS, other_gap: int = OTHER_GAP_DAYS) -> Column:
    """Gap that ends a journey: 35 days for a monthly plan, 90 otherwise (null frequency included)."""
    return F.when(is_monthly("frequency"), F.lit(monthly_gap)).otherwise(F.lit(other_gap))


JOURNEY_COLUMNS = [
    "subscription_id", "customer_id", "start_ts", "end_ts", "frequency", "offer_name", "txn_type",
    "payment_origin", "psp", "source", "medium", "campaign", "coupon_code", "revenue_raw",
    "repair_method", "prev_end_ts", "gap_days", "is_new_journey", "journey_no", "journey_id",
    "journey_start_ts",
]


def journeys_by_frequency(subs: DataFrame, monthly_gap: int = MONTHLY_GAP_DAYS,
                          other_gap: int = OTHER_GAP_DAYS,
                          rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                          key_bound: DataFrame | None = None) -> DataFrame:
    """Journeys where a monthly plan ends its journey after 35 days and other plans after 90."""
    return split_journeys(subs, frequency_threshold(monthly_gap, other_gap), rows_per_chunk, key_bound)


def with_text_dates(collapsed: DataFrame) -> DataFrame:
    """Order and expiry timestamps from valid date texts only (parts unused, nulls kept)."""
    return collapsed.withColumn("start_ts", text_timestamp("start_raw")).withColumn(
        "end_ts", text_timestamp("end_raw")
    )


def journeys_fixed_gap(collapsed: DataFrame, gap: int = FIXED_GAP_DAYS,
                       rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                       key_bound: DataFrame | None = None) -> DataFrame:
    """Journeys without date repair: text dates only, a new journey after ``gap`` days or more.

    Subscriptions with a null date stay in the sequence (ordered last when
    the order date is missing) and each start a journey of their own.
    """
    return split_journeys(with_text_dates(collapsed), F.lit(gap), rows_per_chunk, key_bound)


TENURE_ATTRIBUTES = ["offer_name", "frequency", "psp", "payment_origin", "source", "medium", "campaign"]


def journey_tenure(journeys: DataFrame, attributes: list[str] = TENURE_ATTRIBUTES) -> DataFrame:
    """One row per journey, its tenure computed without monthly expansion.

    ``tenure`` is the largest month index of an expiry in the journey,
    counted from the journey's start month (negative when expiries lie
    before the order). ``attributes`` are those of the journey's first
    subscription. One partial aggregation per journey; no window.
    """
    first = F.max_by(
        F.struct(*[F.col(a) for a in attributes]), F.col("is_new_journey").cast("int")
    )
    agg = journeys.groupBy("customer_id", "journey_no").agg(
        F.max("journey_id").alias("journey_id"),
        F.min("journey_start_ts").alias("journey_start_ts"),
        F.max("end_ts").alias("_last_end"),
        F.count(F.lit(1)).alias("subscriptions"),
        first.alias("_first"),
    )
    return agg.select(
        "customer_id", "journey_no", "journey_id", "journey_start_ts",
        month_index("_last_end", "journey_start_ts").alias("tenure"),
        "subscriptions",
        *[F.col(f"_first.{a}").alias(a) for a in attributes],
    )


def journey_returns(journeys: DataFrame) -> DataFrame:
    """Days from the end of the previous journey's first subscription to each later journey's start.

    Journey numbers are dense per customer, so each journey's first
    subscription is emitted twice, as itself and as the previous journey of
    ``journey_no + 1``, and one aggregation keyed by journey pairs them: no
    window over a customer's history and no self-join (which would compute
    the journeys twice). The gap starts at the previous journey's *first*
    subscription, so it overstates the pause when that journey renewed.
    """
    roles = F.array(
        F.struct(F.col("journey_no").alias("journey_no"), F.lit(True).alias("is_self")),
        F.struct((F.col("journey_no") + 1).alias("journey_no"), F.lit(False).alias("is_self")),
    )
    emitted = journeys.where("is_new_journey").select(
        "customer_id", "start_ts", "end_ts", F.explode(roles).alias("_r")
    ).select("customer_id", "_r.journey_no", "_r.is_self", "start_ts", "end_ts")
    paired = emitted.groupBy("customer_id", "journey_no").agg(
        F.max(F.col("is_self").cast("int")).alias("_has_self"),
        F.max((~F.col("is_self")).cast("int")).alias("_has_previous"),
        F.max(F.when(F.col("is_self"), F.col("start_ts"))).alias("journey_start_ts"),
        F.max(F.when(~F.col("is_self"), F.col("end_ts"))).alias("previous_first_end_ts"),
    )
    return paired.where((F.col("_has_self") == 1) & (F.col("_has_previous") == 1)).select(
        "customer_id", "journey_no", "journey_start_ts", "previous_first_end_ts",
        days_between("previous_first_end_ts", "journey_start_ts").alias("gap_days"),
    )


def customer_journey_counts(journeys: DataFrame) -> DataFrame:
    """Journeys and subscriptions per customer, with the first order and last expiry.

    Journey numbers run densely from 1, so the highest one is the number of
    distinct journeys.
    """
    return journeys.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("journey_no").cast("long").alias("journeys"),
        F.count(F.lit(1)).alias("subscriptions"),
        F.min("start_ts").alias("first_start_ts"),
        F.max("end_ts").alias("last_end_ts"),
    )
