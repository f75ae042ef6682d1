"""Days on which a customer pays for several subscriptions at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlapping_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Per customer with a day covered twice: days paid, days paid twice, the peak and the first such day.

    A subscription covers the days from its start up to, but not including,
    its end. Starts and ends are first summed to one change per customer and
    day, so a customer with any number of subscriptions has at most one row per
    calendar day in the running count.
    """
    first, last = F.col("start_ts").cast("date"), F.col("end_ts").cast("date")
    change = F.explode(F.array(F.struct(first.alias("day"), F.lit(1).alias("by")), F.struct(last.alias("day"), F.lit(-1).alias("by"))))
    days = (
        subscriptions.where(F.col("customer_id").isNotNull() & (first < last))
        .select("customer_id", change.alias("c"))
        .groupBy("customer_id", F.col("c.day").alias("day"))
        .agg(F.sum("c.by").alias("by"))
    )
    order = Window.partitionBy("customer_id").orderBy("day")
    running = days.select(
        "customer_id", "day",
        F.sum("by").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("open"),
        F.datediff(F.lead("day").over(order), "day").alias("length"),
    )
    length_if = lambda least: F.sum(F.when(F.col("open") >= least, F.col("length")).otherwise(0)).cast("long")
    return (
        running.groupBy("customer_id")
        .agg(
            length_if(1).alias("paid_days"), length_if(2).alias("double_days"), F.max("open").alias("peak_subscriptions"),
            F.min(F.when(F.col("open") >= 2, F.col("day"))).alias("first_double_day"),
        )
        .where("double_days > 0")
    )
