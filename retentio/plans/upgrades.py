"""Revenue upgrades: subscriptions earning more than the same customer's previous one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import offer_name, parse_amount, text_timestamp
from retentio.operators.collapse import collapse_first
from retentio.operators.ordered import DEFAULT_ROWS_PER_CHUNK, OrderedScan, rows_per_key

COMPARED = ["subscription_id", "start_ts", "revenue", "offer_name", "frequency", "coupon_code", "psp",
            "payment_origin", "source", "medium", "campaign"]

UPGRADE_COLUMNS = (
    ["customer_id"] + COMPARED + [f"prev_{c}" for c in COMPARED]
)


def revenue_upgrades(payments: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Subscriptions whose revenue is strictly above the customer's previous subscription.

    Subscriptions take the first known value of every column by line
    number; the order date is the valid text date only. Revenue is compared
    as exported, whatever the billing frequencies or the gap between them.
    """
    subs = collapse_first(
        payments,
        ["customer_id", "start_raw", "revenue_raw", "frequency", "coupon_code", "psp", "payment_origin",
         "source", "medium", "campaign"],
    )
    subs = (
        subs.withColumn("start_ts", text_timestamp("start_raw"))
        .withColumn("revenue", parse_amount("revenue_raw"))
        .withColumn("offer_name", offer_name())
        .where(F.col("customer_id").isNotNull() & F.col("start_ts").isNotNull() & F.col("revenue").isNotNull())
        .select("customer_id", *COMPARED)
    )
    # Subscriptions per customer never exceed payment lines per customer.
    bound = rows_per_key(payments, "customer_id")
    scan = OrderedScan(subs, "customer_id", "start_ts", "subscription_id", rows_per_chunk, bound)
    scan.with_previous(COMPARED, prefix="prev_")
    ups = scan.result().where(F.col("revenue") > F.col("prev_revenue"))
    return ups.select(*UPGRADE_COLUMNS)
