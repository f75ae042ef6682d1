"""Collapse payment lines into one row per subscription.

All three variants are a single ``groupBy(subscription_id)`` whose
aggregates (``min_by`` / ``max_by`` / ``min`` / ``max``) fold partially on
the map side, so a subscription with very many lines costs no more than a
well-spread one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions import text_timestamp


def first_known(c: str, order: str = "line_no") -> Column:
    """Value of ``c`` on the earliest line (by ``order``) where it is not null."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def last_known(c: str, order: str = "line_no") -> Column:
    """Value of ``c`` on the latest line (by ``order``) where it is not null."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


COLLAPSED_COLUMNS = [
    "customer_id", "subscription_id", "start_raw", "start_year", "start_month", "start_day",
    "end_raw", "end_year", "end_month", "end_day", "frequency", "txn_type", "payment_origin", "psp",
    "source", "medium", "campaign", "coupon_code", "custom_discount", "paid_date_raw", "revenue_raw",
]


def collapse_subscriptions(lines: DataFrame) -> DataFrame:
    """One row per subscription: first known value of each column in export order.

    Column by column, so one row may mix lines. The expiry text is the
    exception: it is the last known one, while its year/month/day parts
    stay the first known. Texts are kept unparsed. Lines without a
    subscription id are dropped.
    """
    aggs = []
    for c in COLLAPSED_COLUMNS:
        if c == "subscription_id":
            continue
        agg = last_known(c) if c == "end_raw" else first_known(c)
        aggs.append(agg.alias(c))
    aggs.append(F.min("line_no").alias("first_line_no"))
    return (
        lines.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(*aggs)
        .select(*COLLAPSED_COLUMNS, "first_line_no")
    )


MIN_MAX_ATTRIBUTES = [
    "customer_id", "frequency", "psp", "payment_origin", "source", "medium", "campaign",
    "coupon_code", "revenue_raw",
]


def collapse_subscriptions_min_max(lines: DataFrame) -> DataFrame:
    """One row per subscription with its earliest valid order date and latest valid expiry date.

    Dates are parsed first (valid text layouts only), so the interval spans
    every line; other attributes are the first known value by ``line_no``.
    """
    return (
        lines.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(
            *[first_known(c).alias(c) for c in MIN_MAX_ATTRIBUTES[:1]],
            F.min(text_timestamp("start_raw")).alias("start_ts"),
            F.max(text_timestamp("end_raw")).alias("end_ts"),
            *[first_known(c).alias(c) for c in MIN_MAX_ATTRIBUTES[1:]],
        )
        .select("subscription_id", "customer_id", "start_ts", "end_ts", *MIN_MAX_ATTRIBUTES[1:])
    )


def collapse_first(lines: DataFrame, columns=None) -> DataFrame:
    """One row per subscription taking the first known value of every column, expiry included."""
    cols = columns or [c for c in COLLAPSED_COLUMNS if c != "subscription_id"]
    return (
        lines.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(*[first_known(c).alias(c) for c in cols])
    )
