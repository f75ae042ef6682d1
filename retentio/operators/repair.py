"""Repair of subscription dates, with provenance.

A subscription's order and expiry dates come from their text when it is a
valid date, else from the separate year/month/day parts; a monthly plan
still lacking an expiry gets one 30 days after its order. Every kept row
records how its dates were obtained.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import is_monthly, offer_name, part_timestamp, shift_days, text_timestamp

# Length of the period imputed for a monthly plan, in days.
IMPUTED_PERIOD_DAYS = 30

# Provenance tags of repaired dates.
ORIGINAL = "original"
RECONSTRUCTED = "reconstructed"
IMPUTED = "imputed"

REPAIRED_COLUMNS = [
    "subscription_id", "customer_id", "start_ts", "end_ts", "frequency", "offer_name", "txn_type",
    "payment_origin", "psp", "source", "medium", "campaign", "coupon_code", "revenue_raw",
    "repair_method",
]


def with_repaired_dates(subs: DataFrame, use_parts: bool = True, impute_end: bool = True,
                        days: int = IMPUTED_PERIOD_DAYS) -> DataFrame:
    """Add ``start_ts``, ``end_ts``, ``repair_method`` and ``dates_usable`` to collapsed subscriptions.

    * text dates in a valid layout are used as they are;
    * otherwise (``use_parts``) the year/month/day parts rebuild the date;
    * a monthly plan with an order date and no expiry gets one ``days``
      later (``impute_end``);
    * ``repair_method`` is ``imputed`` when the expiry was imputed, else
      ``reconstructed`` when either text was not a valid date, else
      ``original``.

    Nothing is dropped here, so audits can count what a later filter on
    ``dates_usable`` removes.
    """
    start_text = text_timestamp("start_raw")
    end_text = text_timestamp("end_raw")
    if use_parts:
        start = F.coalesce(start_text, part_timestamp("start_year", "start_month", "start_day"))
        end = F.coalesce(end_text, part_timestamp("end_year", "end_month", "end_day"))
    else:
        start, end = start_text, end_text
    out = subs.withColumn("start_ts", start).withColumn("_end_found", end)
    imputed = F.lit(False)
    if impute_end:
        imputed = is_monthly("frequency") & F.col("start_ts").isNotNull() & F.col("_end_found").isNull()
    out = (
        out.withColumn("_end_imputed", imputed)
        .withColumn("end_ts", F.when(F.col("_end_imputed"), shift_days("start_ts", days)).otherwise(F.col("_end_found")))
        .withColumn(
            "repair_method",
            F.when(F.col("_end_imputed"), F.lit(IMPUTED))
            .when(start_text.isNull() | end_text.isNull(), F.lit(RECONSTRUCTED))
            .otherwise(F.lit(ORIGINAL)),
        )
        .withColumn("dates_usable", F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
        .drop("_end_found", "_end_imputed")
    )
    return out


def repair_subscription_dates(collapsed: DataFrame) -> DataFrame:
    """Subscriptions with usable dates, their repair method and offer name."""
    return (
        with_repaired_dates(collapsed)
        .where("dates_usable")
        .withColumn("offer_name", offer_name())
        .select(*REPAIRED_COLUMNS)
    )


def repair_audit(collapsed: DataFrame) -> DataFrame:
    """How many subscriptions kept original, reconstructed or imputed dates, and how many were dropped.

    One row per measure, all five always present; ``total`` equals the sum
    of the four others.
    """
    tagged = with_repaired_dates(collapsed)
    counts = tagged.agg(
        F.count_if(F.col("dates_usable") & (F.col("repair_method") == ORIGINAL)).alias(ORIGINAL),
        F.count_if(F.col("dates_usable") & (F.col("repair_method") == RECONSTRUCTED)).alias(RECONSTRUCTED),
        F.count_if(F.col("dates_usable") & (F.col("repair_method") == IMPUTED)).alias(IMPUTED),
        F.count_if(~F.col("dates_usable")).alias("dropped"),
        F.count(F.lit(1)).alias("total"),
    )
    measures = [ORIGINAL, RECONSTRUCTED, IMPUTED, "dropped", "total"]
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("subscriptions")) for m in measures])
        ).alias("r")
    ).select("r.measure", "r.subscriptions")


def _imputable():
    """Whether a monthly plan lacks only its end, and whether it lacks only its start."""
    monthly, start, end = is_monthly("frequency"), F.col("start_ts").isNotNull(), F.col("end_ts").isNotNull()
    return monthly & start & ~end, monthly & end & ~start


def imputation_audit(minmax: DataFrame) -> DataFrame:
    """One row: subscriptions, imputed ends and starts, and how many were dropped or kept by :func:`impute_monthly_dates`."""
    end_imputed, start_imputed = _imputable()
    kept = end_imputed | start_imputed | (F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    return minmax.agg(
        F.count(F.lit(1)).alias("subscriptions"), F.count_if(end_imputed).alias("ends_imputed"),
        F.count_if(start_imputed).alias("starts_imputed"), F.count_if(~F.coalesce(kept, F.lit(False))).alias("dropped"),
        F.count_if(kept).alias("kept"),
    )


def impute_monthly_dates(minmax: DataFrame, days: int = IMPUTED_PERIOD_DAYS) -> DataFrame:
    """Fill a missing end or start of a monthly plan 30 days from the other, then drop what still lacks a date.

    Works on the earliest/latest parsed dates of
    :func:`retentio.operators.collapse.collapse_subscriptions_min_max`;
    the time of day is kept.
    """
    end_imputed, start_imputed = _imputable()
    out = (
        minmax.withColumn("end_imputed", end_imputed)
        .withColumn("start_imputed", start_imputed)
        .withColumn("end_ts", F.when(F.col("end_imputed"), shift_days("start_ts", days)).otherwise(F.col("end_ts")))
        .withColumn("start_ts", F.when(F.col("start_imputed"), shift_days("end_ts", -days)).otherwise(F.col("start_ts")))
        .where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    )
    return out.select(
        "subscription_id", "customer_id", "start_ts", "end_ts", "frequency", "psp", "payment_origin",
        "source", "medium", "campaign", "coupon_code", "revenue_raw", "end_imputed", "start_imputed",
    )
