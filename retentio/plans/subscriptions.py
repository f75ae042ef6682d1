"""Subscription tables shared by the journey analyses.

Each builder states which cleaning and date handling its analysis uses;
the journey analyses differ only in these choices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import offer_name
from retentio.operators.cleaning import dedupe_subscription_lines
from retentio.operators.collapse import collapse_subscriptions
from retentio.operators.repair import REPAIRED_COLUMNS, repair_subscription_dates, with_repaired_dates


def deduped_subscriptions(payments: DataFrame) -> DataFrame:
    """Collapsed subscriptions after exported copies are removed."""
    return collapse_subscriptions(dedupe_subscription_lines(payments))


def repaired_subscriptions(payments: DataFrame) -> DataFrame:
    """Deduplicated, collapsed subscriptions with repaired dates (text, else parts, else 30-day imputation)."""
    return repair_subscription_dates(deduped_subscriptions(payments))


def text_dated_subscriptions(collapsed: DataFrame, impute_end: bool = False) -> DataFrame:
    """Subscriptions dated from valid texts only, null dates kept.

    With ``impute_end``, a monthly plan with a valid order text and no valid
    expiry text ends 30 days after its order.
    """
    out = with_repaired_dates(collapsed, use_parts=False, impute_end=impute_end)
    return out.withColumn("offer_name", offer_name()).select(*REPAIRED_COLUMNS)


def part_repaired_subscriptions(collapsed: DataFrame) -> DataFrame:
    """Dates from valid text, else from parts, with 30-day end imputation; undated subscriptions dropped."""
    out = with_repaired_dates(collapsed).where(F.col("dates_usable"))
    return out.withColumn("offer_name", offer_name()).select(*REPAIRED_COLUMNS)
