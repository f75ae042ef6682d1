"""Monthly ledgers: one row per subscription and calendar month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import month_index, monthly_amount, parse_number
from retentio.functions.amounts import ANNUAL_TOKENS_BILINGUAL, MONTHLY_TOKENS_BILINGUAL
from retentio.operators.months import expand_month_starts, expand_months

JOURNEY_LEDGER_COLUMNS = [
    "subscription_id", "customer_id", "journey_no", "journey_id", "journey_start_ts", "month",
    "month_index", "monthly_amount", "start_ts", "end_ts", "offer_name", "frequency", "psp",
    "payment_origin", "source", "medium", "campaign", "repair_method",
]


def journey_ledger(journeys: DataFrame) -> DataFrame:
    """Every subscription expanded to the calendar months it touches, indexed from its journey's start.

    Overlapping subscriptions each keep their rows. The monthly amount is
    computed once per subscription, before the expansion.
    """
    amount = monthly_amount(parse_number("revenue_raw"), "frequency")
    src = journeys.withColumn("monthly_amount", amount)
    if "repair_method" not in src.columns:
        src = src.withColumn("repair_method", F.lit(None).cast("string"))
    return (
        expand_months(src)
        .withColumn("month_index", month_index("month", "journey_start_ts"))
        .select(*JOURNEY_LEDGER_COLUMNS)
    )


def journey_spans(journeys: DataFrame) -> DataFrame:
    """The months of :func:`journey_ledger` as one row per subscription: ``first_index`` to ``last_index``.

    Subscriptions whose expiry month precedes their order month, or that lack a
    date, have no months and are left out.
    """
    return (
        journeys.where(month_index("end_ts", "start_ts") >= 0)
        .withColumn("first_index", month_index("start_ts", "journey_start_ts"))
        .withColumn("last_index", month_index("end_ts", "journey_start_ts"))
    )


SUBSCRIPTION_LEDGER_COLUMNS = [
    "customer_id", "subscription_id", "month", "monthly_amount", "month_index", "is_first_journey",
    "start_ts", "end_ts", "frequency", "enrolment_month", "revenue_raw", "start_year", "start_month",
    "start_day", "end_year", "end_month", "end_day", "psp", "payment_origin", "paid_date_raw",
    "coupon_code", "custom_discount", "source", "medium", "campaign", "journey_no",
]


def subscription_ledger(journeys: DataFrame) -> DataFrame:
    """Ledger of month starts inside each subscription, indexed from the subscription's own start.

    Only first days of months inside the interval count, so the index often
    starts at 1; an interval with none gives its start month. Amounts accept
    English and French frequency words. ``is_first_journey`` flags the
    customer's first journey; date parts are recomputed from the dates used.
    """
    amount = monthly_amount(
        parse_number("revenue_raw"), "frequency", ANNUAL_TOKENS_BILINGUAL, MONTHLY_TOKENS_BILINGUAL
    )
    src = journeys.withColumn("monthly_amount", amount)
    return (
        expand_month_starts(src)
        .withColumn("month_index", month_index("month", "start_ts"))
        .withColumn("is_first_journey", F.col("journey_no") == 1)
        .withColumn("enrolment_month", F.month("start_ts"))
        .withColumn("start_year", F.year("start_ts"))
        .withColumn("start_month", F.month("start_ts"))
        .withColumn("start_day", F.dayofmonth("start_ts"))
        .withColumn("end_year", F.year("end_ts"))
        .withColumn("end_month", F.month("end_ts"))
        .withColumn("end_day", F.dayofmonth("end_ts"))
        .select(*SUBSCRIPTION_LEDGER_COLUMNS)
    )
