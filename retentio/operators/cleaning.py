"""Line-level cleaning of the payments export."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions import parse_amount, part_timestamp, text_timestamp
from retentio.operators.joins import DEFAULT_ROWS_PER_TASK, broadcast_if_small, join_lookup
from retentio.operators.ordered import rows_per_key
from retentio.sources.schemas import PAYMENT_COLUMNS

# change_kind of a re-delivery that withdraws its line.
DELETE_KIND = "delete"


def current_payments(payments: DataFrame, reexports: DataFrame) -> DataFrame:
    """Apply later re-deliveries to the export: the newest version of each line wins.

    Versions of a line are its payments row (revision 0) and every
    re-delivery with its ``line_no``. The highest revision wins and replaces
    every column, nulls included; a winning ``delete`` removes the line.
    Re-deliveries of lines absent from ``payments`` are ignored, and exact
    re-sent copies count once.

    Only a small share of lines is ever re-sent, so versions are resolved
    for those lines only (one aggregation keyed by ``line_no``); every other
    line passes through an anti-join on the re-sent line numbers, which are
    broadcast when their count allows.
    """
    value_cols = [c for c in PAYMENT_COLUMNS if c != "line_no"]
    resent_keys = broadcast_if_small(reexports.select("line_no").distinct())
    untouched = payments.join(resent_keys, "line_no", "left_anti").select(
        *PAYMENT_COLUMNS, F.lit(0).alias("revision")
    )
    original = payments.join(resent_keys, "line_no", "left_semi").select(
        *PAYMENT_COLUMNS, F.lit(0).alias("revision"), F.lit("update").alias("change_kind"),
        F.lit(0).alias("_resent"),
    )
    resent = reexports.select(
        *PAYMENT_COLUMNS, F.col("revision").cast("int").alias("revision"), "change_kind",
        F.lit(1).alias("_resent"),
    )
    newest = (
        original.unionByName(resent)
        .groupBy("line_no")
        .agg(
            F.max_by(
                F.struct(*value_cols, "revision", "change_kind"),
                F.struct("revision", "_resent"),
            ).alias("v"),
            F.min("_resent").alias("_first_source"),
        )
    )
    changed = newest.where(
        (F.col("_first_source") == 0) & (F.col("v.change_kind") != F.lit(DELETE_KIND))
    ).select("line_no", *[F.col(f"v.{c}").alias(c) for c in value_cols], F.col("v.revision").alias("revision"))
    return untouched.unionByName(changed)


def dedupe_payment_lines(payments: DataFrame) -> DataFrame:
    """Drop lines exported twice: equal in every column but ``line_no``.

    The lowest ``line_no`` of each group of copies survives. Grouping on
    every other column lets Spark fold copies map-side, so even a copy
    group holding a third of the table shrinks before the shuffle.
    """
    others = [c for c in payments.columns if c != "line_no"]
    return payments.groupBy(*others).agg(F.min("line_no").alias("line_no")).select(*payments.columns)


def dedupe_subscription_lines(payments: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """:func:`dedupe_payment_lines` for lines that are collapsed to subscriptions next; lines without a subscription go.

    Copies belong to one subscription, so the lines are dealt out and sorted by
    subscription once, and the collapse finds them in place instead of moving the
    export a second time. An export with a subscription of more than
    ``rows_per_task`` lines is deduplicated in the general way, which folds its copies first.
    """
    lines = payments.where(F.col("subscription_id").isNotNull())
    if rows_per_key(lines, "subscription_id").where(F.col("rows") > rows_per_task).limit(1).count():
        return dedupe_payment_lines(lines)
    others = [c for c in payments.columns if c not in ("line_no", "subscription_id")]
    copies = Window.partitionBy("subscription_id", *others).orderBy(F.col("line_no").asc_nulls_last())
    numbered = lines.repartition("subscription_id").withColumn("_copy", F.row_number().over(copies))
    return numbered.where("_copy = 1").drop("_copy")


def join_coupons(payments: DataFrame, coupons: DataFrame) -> DataFrame:
    """Left join of lines to the coupon lookup on the exact code.

    Case and trailing spaces matter; a null or unknown code keeps the line
    with null coupon columns, and a code present n times gives n rows. The
    lookup is broadcast after a size check; a larger one is joined without overloading
    the tasks of common codes.
    """
    return join_lookup(payments, coupons, "coupon_code", "coupon_id")


def typed_payments(payments: DataFrame) -> DataFrame:
    """Every line with its dates and amount parsed beside the untouched raw text."""
    return payments.select(
        *payments.columns,
        text_timestamp("start_raw").alias("start_text_ts"),
        text_timestamp("end_raw").alias("end_text_ts"),
        part_timestamp("start_year", "start_month", "start_day").alias("start_part_ts"),
        part_timestamp("end_year", "end_month", "end_day").alias("end_part_ts"),
        parse_amount("revenue_raw").alias("revenue"),
    )


CLEAN_LINE_COLUMNS = [
    "line_no", "customer_id", "subscription_id", "start_ts", "end_ts", "frequency", "txn_type",
    "payment_origin", "psp", "source", "medium", "campaign", "revenue",
]


def clean_payment_lines(payments: DataFrame) -> DataFrame:
    """Cohort-model cleaning: dates from their year/month/day parts only.

    Keeps lines with a customer and both part dates; an expiry before the
    order is kept. Date texts are not used.
    """
    return (
        payments.select(
            "line_no", "customer_id", "subscription_id",
            part_timestamp("start_year", "start_month", "start_day").alias("start_ts"),
            part_timestamp("end_year", "end_month", "end_day").alias("end_ts"),
            "frequency", "txn_type", "payment_origin", "psp", "source", "medium", "campaign",
            parse_amount("revenue_raw").alias("revenue"),
        )
        .where(F.col("customer_id").isNotNull() & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    )


__all__ = [
    "CLEAN_LINE_COLUMNS",
    "clean_payment_lines",
    "current_payments",
    "dedupe_payment_lines",
    "dedupe_subscription_lines",
    "join_coupons",
    "typed_payments",
]
