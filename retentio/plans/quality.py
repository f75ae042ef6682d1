"""Data-quality diagnostics of monthly subscriptions with unparseable dates.

Subscriptions are collapsed without repair; a monthly subscription is
*invalid* when its order or expiry text is not a valid date. Line-level
counts are pre-aggregated per subscription before they meet the
per-subscription flags, so a subscription with very many lines crosses the
shuffle as a handful of rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import is_monthly, offer_name, text_timestamp
from retentio.operators.collapse import collapse_subscriptions
from retentio.operators.profiles import share_profile
from retentio.operators.ranking import top_per_group
from retentio.plans.journeys import keep_if_any
from retentio.sources.storage import cut_lineage

PROFILE_ATTRIBUTES = ("offer_name", "payment_origin", "psp", "source", "medium")


def monthly_validity(payments: DataFrame) -> DataFrame:
    """One row per monthly subscription with ``invalid``: its order or expiry text is not a valid date."""
    subs = collapse_subscriptions(payments)
    return subs.where(is_monthly("frequency")).select(
        "subscription_id",
        (text_timestamp("start_raw").isNull() | text_timestamp("end_raw").isNull()).alias("invalid"),
    )


def invalid_date_profile(payments: DataFrame, k: int = 10) -> DataFrame:
    """Profile of the payment lines of invalid monthly subscriptions against the valid ones.

    Ranked by the invalid share; empty when no subscription is invalid.
    The per-subscription flags feed both the profile and the emptiness
    check, so they are materialised once.
    """
    flags = cut_lineage(monthly_validity(payments))
    lines = (
        payments.where(F.col("subscription_id").isNotNull())
        .withColumn("offer_name", offer_name())
        .groupBy("subscription_id", *PROFILE_ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    units = lines.join(flags, "subscription_id").withColumn(
        "_group", F.when(F.col("invalid"), F.lit("invalid")).otherwise(F.lit("valid"))
    )
    prof = share_profile(units, "_group", ["invalid", "valid"], PROFILE_ATTRIBUTES, "invalid", k, weight="_lines")
    return keep_if_any(prof, flags.where("invalid")).select("attribute", "value", "rank", "invalid_pct", "valid_pct")


def invalid_date_values(payments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` commonest raw order and expiry texts on lines of invalid monthly subscriptions.

    Null is a value of its own; ties by text with null first.
    """
    invalid = monthly_validity(payments).where("invalid").select("subscription_id")
    texts = F.explode(
        F.array(
            F.struct(F.lit("start_raw").alias("field"), F.col("start_raw").alias("raw_value")),
            F.struct(F.lit("end_raw").alias("field"), F.col("end_raw").alias("raw_value")),
        )
    )
    per_sub = (
        payments.where(F.col("subscription_id").isNotNull())
        .select("subscription_id", texts.alias("_t"))
        .groupBy("subscription_id", "_t.field", "_t.raw_value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counts = (
        per_sub.join(invalid, "subscription_id", "left_semi")
        .groupBy("field", "raw_value")
        .agg(F.sum("_n").alias("lines"))
    )
    return top_per_group(
        counts, ["field"], [F.col("lines").desc(), F.col("raw_value").asc_nulls_first()], k
    ).select("field", "raw_value", "lines", "rank").orderBy("field", "rank")


def invalid_date_summary(payments: DataFrame) -> DataFrame:
    """One row: monthly subscriptions, how many are invalid or valid, and the lines of invalid ones."""
    flags = monthly_validity(payments)
    lines = (
        payments.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return (
        flags.join(lines, "subscription_id", "left")
        .agg(
            F.count(F.lit(1)).alias("monthly_subscriptions"),
            F.count_if("invalid").alias("invalid"),
            F.coalesce(F.sum(F.when(F.col("invalid"), F.col("_lines"))), F.lit(0)).cast("long").alias("invalid_lines"),
        )
        .select(
            "monthly_subscriptions", "invalid",
            (F.col("monthly_subscriptions") - F.col("invalid")).alias("valid"), "invalid_lines",
        )
    )
