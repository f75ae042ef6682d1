"""Subscribers and monthly revenue won, won back, raised, lowered and lost per calendar month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentio.functions import month_floor
from retentio.sources.storage import cut_lineage

# Smaller changes of a customer's amount are rounding.
LEAST_CHANGE = 0.0001
MEASURES = [
    "customers", "new_customers", "returned_customers", "lost_customers", "amount", "new_amount",
    "returned_amount", "raised_amount", "lowered_amount", "lost_amount",
]


def subscriber_movements(ledger: DataFrame) -> DataFrame:
    """One row per month from the first ledger month to that of the latest order, gaps included.

    A customer is active in the months with a ledger row and pays the sum of
    its amounts (null: 0). Rows are first summed per customer and month, so a
    customer's history is at most one row per calendar month, however many
    subscriptions they hold.
    """
    active = ledger.where(F.col("customer_id").isNotNull()).groupBy("customer_id", F.col("month").cast("date").alias("month")).agg(
        F.coalesce(F.sum("monthly_amount"), F.lit(0.0)).alias("paid"), F.max("start_ts").alias("last_start")
    )
    history = Window.partitionBy("customer_id").orderBy("month")
    steps = active.select(
        "month", "paid", "last_start", F.add_months("month", 1).alias("next_month"),
        F.lag("month").over(history).alias("before"), F.lag("paid").over(history).alias("paid_before"),
        F.lead("month").over(history).alias("after"),
    )
    new = F.col("before").isNull()
    stayed = F.coalesce(F.add_months("before", 1) == F.col("month"), F.lit(False))
    leaves = F.col("after").isNull() | (F.col("after") > F.col("next_month"))
    change = F.when(stayed, F.col("paid") - F.col("paid_before"))

    def row(month, **values):
        kind = lambda name: "long" if name.endswith("customers") else "double"
        return F.struct(month.alias("month"), *[F.coalesce(values.get(m, F.lit(0)), F.lit(0)).cast(kind(m)).alias(m) for m in MEASURES])

    here = row(
        F.col("month"), customers=F.lit(1), amount=F.col("paid"),
        new_customers=new.cast("int"), new_amount=F.when(new, F.col("paid")),
        returned_customers=(~new & ~stayed).cast("int"), returned_amount=F.when(~new & ~stayed, F.col("paid")),
        raised_amount=F.when(change >= LEAST_CHANGE, change), lowered_amount=F.when(change <= -LEAST_CHANGE, -change),
    )
    gone = row(F.col("next_month"), lost_customers=F.lit(1), lost_amount=F.col("paid"))
    moves = steps.select("last_start", F.explode(F.when(leaves, F.array(here, gone)).otherwise(F.array(here))).alias("move"))
    monthly = cut_lineage(
        moves.groupBy("move.month").agg(F.max("last_start").alias("last_start"), *[F.sum(f"move.{m}").alias(m) for m in MEASURES])
    )
    span = monthly.agg(F.min("month").alias("first"), month_floor(F.max("last_start")).cast("date").alias("last"))
    months = span.where("first <= last").select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(monthly, "month", "left").select("month", *[F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES])
