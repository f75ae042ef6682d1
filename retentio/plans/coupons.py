"""What coupons bring: the journeys they won and how long those lasted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators.joins import broadcast_if_small
from retentio.operators.journeys import journey_tenure

# Months of tenure up to which a journey churned early, and above which it is loyal.
EARLY_MONTHS, LOYAL_MONTHS = 2, 12


def _code(column: str):
    """A coupon code without edge spaces and case; null when nothing is left."""
    code = F.upper(F.trim(F.col(column)))
    return F.when(code != "", code)


def coupon_loyalty(journeys: DataFrame, coupons: DataFrame) -> DataFrame:
    """One row per coupon code in the lookup or on a journey, and one with a null code for journeys without a coupon.

    A journey's coupon is that of its first subscription. The validity
    periods of a repeated coupon id are gathered first, so it multiplies no
    journey.
    """
    within = lambda p: (p["valid_from"].isNull() | (F.col("journey_start_ts") >= p["valid_from"])) & (
        p["valid_to"].isNull() | (F.col("journey_start_ts") <= p["valid_to"]))
    known = coupons.select(_code("coupon_id").alias("code"), F.struct("valid_from", "valid_to").alias("period")).where("code is not null")
    known = known.groupBy("code").agg(F.collect_set("period").alias("periods"))
    won = journey_tenure(journeys, ["coupon_code"]).withColumn("code", _code("coupon_code"))
    won = won.join(broadcast_if_small(known), "code", "left").select(
        "code", F.col("periods").isNotNull().alias("known"), F.lit(1).alias("journey"), "customer_id", "tenure",
        (~F.coalesce(F.exists("periods", within), F.lit(False))).alias("outside"),
    )
    # Codes without journeys, and the row of journeys without a coupon.
    listed = known.select("code", F.lit(True).alias("known"))
    none = journeys.sparkSession.range(1).select(F.lit(None).cast("string").alias("code"), F.lit(False).alias("known"))
    share = lambda condition: F.try_divide(F.lit(100.0) * F.count_if(condition), F.count("journey"))
    report = won.unionByName(listed.unionByName(none), allowMissingColumns=True).groupBy("code").agg(
        F.max("known").alias("known"), F.count("journey").alias("journeys"), F.count_distinct("customer_id").alias("customers"),
        share(F.col("tenure") <= EARLY_MONTHS).alias("early_churn_pct"), share(F.col("tenure") > LOYAL_MONTHS).alias("loyal_pct"),
        F.count_if("outside").alias("outside_validity"),
    )
    return report.select(
        "code", F.when(F.col("code").isNotNull(), F.col("known")).alias("known"), "journeys", "customers", "early_churn_pct", "loyal_pct",
        F.when(F.col("code").isNotNull() & F.col("known"), F.col("outside_validity")).alias("outside_validity"),
    )
