"""Monthly close: money taken in, revenue earned by service days, and what is still owed as service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions import month_floor, parse_amount, part_timestamp, text_timestamp
from retentio.operators.cleaning import dedupe_payment_lines
from retentio.sources.schemas import PAYMENT_COLUMNS

# Smaller sums are rounding.
LEAST_SUM = 0.0001


def booked_lines(current: DataFrame) -> DataFrame:
    """Payment lines without copies, with ``order_day``, ``expiry_day``, ``amount`` and why a line can't be booked.

    ``left_out`` is null for lines that count, else ``no order day``, ``no amount`` or both.
    """
    day = lambda end: F.coalesce(text_timestamp(f"{end}_raw"), part_timestamp(*[f"{end}_{part}" for part in ("year", "month", "day")])).cast("date")
    lines = dedupe_payment_lines(current.select(*PAYMENT_COLUMNS)).select(
        "line_no", "customer_id", "subscription_id", "start_raw", "end_raw", "revenue_raw",
        day("start").alias("order_day"), day("end").alias("expiry_day"), parse_amount("revenue_raw").alias("amount"),
    )
    reasons = F.concat_ws(", ", F.when(F.col("order_day").isNull(), F.lit("no order day")), F.when(F.col("amount").isNull(), F.lit("no amount")))
    return lines.withColumn("left_out", F.nullif(reasons, F.lit("")))


def revenue_recognition(booked: DataFrame) -> DataFrame:
    """``cash``, ``earned`` and ``deferred`` per month, from the first to the last order month.

    An amount is earned in equal shares on each day from the order day up to the day
    before the expiry; without a later expiry, all on the order day. A line adds its
    share of its first and last month, and starts and stops a daily rate for the
    months between, so a payment for many years costs no more than one for two months.
    """
    first = month_floor("order_day")
    days = F.datediff("expiry_day", "order_day")
    last = F.when(days > 0, month_floor("expiry_day"))
    spread = F.coalesce(last > first, F.lit(False))
    rate = F.col("amount").cast("double") / days
    second = F.add_months(first, 1)

    def entry(month, cash=F.lit(0), part=F.lit(0.0), rate=F.lit(0.0)):
        return F.struct(month.alias("month"), cash.cast("decimal(18,4)").alias("cash"), part.alias("part"), rate.alias("rate"))

    at_once = F.array(entry(first, F.col("amount"), F.col("amount").cast("double")))
    in_shares = F.array(
        entry(first, F.col("amount"), rate * F.datediff(second, "order_day")), entry(second, rate=rate),
        entry(last, part=rate * F.datediff("expiry_day", last), rate=-rate),
    )
    entries = booked.where("left_out is null").select("order_day", F.inline(F.when(spread, in_shares).otherwise(at_once)))
    monthly = entries.groupBy("month").agg(
        F.max(month_floor("order_day")).alias("ordered"), F.sum("cash").alias("cash"), F.sum("part").alias("part"), F.sum("rate").alias("rate")
    )
    # From here on there is one row per month.
    order = Window.partitionBy().orderBy("month")
    until = monthly.withColumn("_last", F.max("ordered").over(Window.partitionBy())).withColumn("_next", F.lead("month").over(order))
    until = until.withColumn("rate", F.sum("rate").over(order)).where(F.col("month") <= F.col("_last"))
    # Months in which nothing changes keep the rate of the month before.
    stop = F.least(F.coalesce(F.add_months("_next", -1), F.col("month")), F.col("_last"))
    every = until.select("cash", "part", "rate", F.posexplode(F.sequence("month", stop, F.expr("INTERVAL 1 MONTH"))).alias("_nth", "_month"))
    here = F.col("_nth") == 0
    sums = every.select(
        F.col("_month").alias("month"), F.when(here, F.col("cash")).otherwise(0).alias("cash"),
        (F.when(here, F.col("part")).otherwise(0.0) + F.col("rate") * F.dayofmonth(F.last_day("_month"))).alias("earned"),
    )
    owed = F.sum("cash").over(order).cast("double") - F.sum("earned").over(order)
    visible = lambda c: F.when(F.abs(c) < LEAST_SUM, 0.0).otherwise(c)
    return sums.select("month", *[visible(c).alias(name) for name, c in (("cash", F.col("cash").cast("double")), ("earned", F.col("earned")), ("deferred", owed))])
