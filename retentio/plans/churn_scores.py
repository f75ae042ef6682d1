"""Chance that a new journey ends within its first months, learned from past journeys."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import month_index, part_timestamp, text_timestamp
from retentio.operators.journeys import journey_tenure
from retentio.plans.journeys import EARLY_TENURE

# What the first payment line says about a subscriber.
ATTRIBUTES = ["frequency", "txn_type", "payment_origin", "psp", "source", "medium", "campaign", "coupon_code"]
# Hashed attribute values; a few hundred coupons and campaigns rarely meet in one bucket.
BUCKETS = 1 << 13


def first_order_lines(payments: DataFrame) -> DataFrame:
    """The earliest dated payment line of each subscription: ``subscription_id, line`` (``order_ts, line_no`` and the attributes).

    Collapsed subscriptions fill gaps from later lines; here they stay null.
    """
    order_ts = F.coalesce(text_timestamp("start_raw"), part_timestamp("start_year", "start_month", "start_day"))
    line = F.struct(order_ts.alias("order_ts"), "line_no", *[F.lower(F.trim(a)).alias(a) for a in ATTRIBUTES])
    dated = payments.select("subscription_id", line.alias("line")).where("subscription_id is not null and line.order_ts is not null")
    return dated.groupBy("subscription_id").agg(F.min("line").alias("line"))


def journeys_at_start(journeys: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per journey: its key, start and tenure, and the attributes known when it starts.

    ``returning`` tells whether the customer had a journey before. Attributes of a
    line dated after the journey's start are unknown at that time, hence null.
    """
    known = F.col("line.order_ts") <= F.col("journey_start_ts")
    return journey_tenure(journeys, ["subscription_id"]).join(first_order_lines(payments), "subscription_id", "left").select(
        "customer_id", "journey_no", "journey_start_ts", "tenure", (F.col("journey_no") > 1).cast("string").alias("returning"),
        *[F.when(known, F.col(f"line.{a}")).alias(a) for a in ATTRIBUTES],
    )


def early_churn_scores(starts: DataFrame, cutoff: str = "2024-01-01", early: int = EARLY_TENURE) -> DataFrame:
    """Score every journey that starts on or after ``cutoff`` by its chance of a tenure of at most ``early``.

    ``starts`` is :func:`journeys_at_start`, read several times, so store it first.
    A logistic regression learns from the journeys whose outcome was settled by
    the cutoff; without both outcomes among them, all get the smoothed share of
    early churners. Missing attributes add nothing to a score and unseen ones
    nearly nothing. ``churned`` is null while the outcome is open: when the
    journey starts less than ``early + 1`` months before the latest one.
    """
    cut = F.lit(cutoff).cast("timestamp_ntz")
    latest = F.lit(starts.agg(F.max("journey_start_ts")).first()[0]).cast("timestamp_ntz")
    settled = lambda by: month_index(by, "journey_start_ts") > early
    rows = starts.withColumn("churned", F.when(settled(latest), F.col("tenure") <= early))
    past = rows.where((F.col("journey_start_ts") < cut) & settled(cut) & F.col("churned").isNotNull())
    recent = rows.where(F.col("journey_start_ts") >= cut)
    n, left = past.agg(F.count("*"), F.count_if("churned")).first()
    if 0 < left < n:
        hasher = FeatureHasher(numFeatures=BUCKETS, inputCols=["returning", *ATTRIBUTES], outputCol="features")
        training = hasher.transform(past).select("features", F.col("churned").cast("double").alias("label"))
        model = LogisticRegression(regParam=1e-3, maxIter=50, standardization=False).fit(training)
        recent = model.transform(hasher.transform(recent)).withColumn("churn_probability", vector_to_array("probability")[1])
    else:
        recent = recent.withColumn("churn_probability", F.lit((left + 1) / (n + 2)))
    return recent.select("customer_id", "journey_no", "journey_start_ts", "churn_probability", "churned")
