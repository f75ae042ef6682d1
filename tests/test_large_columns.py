"""Exact statistics of columns with many distinct values, and joins to lookups too large to broadcast."""

import numpy as np
import pytest
import datetime as dt

from pyspark.sql import functions as F

from retentio.operators.cleaning import dedupe_subscription_lines
from retentio.operators.joins import join_lookup
from retentio.operators.stats import STATISTICS, ValueCounts, describe
from retentio.plans.journeys import journey_cohort_revenue
from retentio.plans.subscriptions import deduped_subscriptions
from retentio.sources.schemas import PAYMENTS_SCHEMA


@pytest.mark.parametrize("n", [1, 2, 7, 5000])
def test_quartiles_of_distinct_and_repeated_values(spark, n):
    rng = np.random.default_rng(n)
    # A third of the rows share one value, the others hardly repeat.
    values = np.where(rng.random(n) < 0.34, 9.99, np.round(rng.lognormal(3, 2, n) - 20, 4))
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double").select(F.col("x").cast("decimal(18,4)").alias("x"))
    row = describe(df, "x", prefix="x_").first()
    expected = [n, values.mean(), values.std(ddof=1) if n > 1 else None, values.min(), *np.quantile(values, [0.25, 0.5, 0.75]), values.max()]
    assert row.asDict() == {f"x_{name}": v if v is None else pytest.approx(v, rel=1e-9) for name, v in zip(STATISTICS, expected)}


def test_no_range_holds_all_values(spark):
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # Half of the rows are zero.
        counts = ValueCounts(spark.range(40_000).select(F.greatest(F.col("id") - 20_000, F.lit(0)).alias("x")), "x")
        sizes = [r["count"] for r in counts.values.groupBy("range").count().collect()]
        assert len(sizes) == 8 and max(sizes) < 6_000
        assert counts.at_ranks([0, 20_000, 20_001, 39_999]) == {0: 0, 20_000: 0, 20_001: 1, 39_999: 19_999}
        assert counts.quantiles([0.0, 0.5, 1.0]) == [0, 0, 19_999]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)


def test_statistics_of_nothing(spark):
    row = describe(spark.createDataFrame([(None,)], "x double"), "x").first()
    assert row.asDict() == dict.fromkeys(STATISTICS) | {"n": 0}


def test_a_large_lookup_gives_the_same_rows(spark):
    # Half of the rows have the same code, a tenth none; code 3 is twice in the lookup and 6 is not.
    code = F.when(F.col("id") % 10 == 0, None).when(F.col("id") % 2 == 0, 3).otherwise(F.col("id") % 7)
    rows = spark.range(5000).select("id", code.cast("string").alias("code"), F.lit("left").alias("name"))
    lookup = spark.createDataFrame([(str(i), f"coupon {i}") for i in [*range(6), 3]] + [(None, "no code")], "coupon string, name string")
    small = join_lookup(rows, lookup, "code", "coupon")
    large = join_lookup(rows, lookup, "code", "coupon", max_rows=3, rows_per_task=100)
    assert large.columns == small.columns == ["id", "code", "name", "coupon", "name"]
    found = sorted(map(tuple, large.collect()), key=repr)
    assert found == sorted(map(tuple, small.collect()), key=repr) and len(found) == 5000 + rows.where("code = '3'").count()


def test_a_common_key_is_dealt_over_tasks(spark):
    previous = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(8000).select("id", F.when(F.col("id") < 7000, "hot").alias("code"))
        lookup = spark.createDataFrame([("hot", 1), ("cold", 2)], "coupon string, n int")
        joined = join_lookup(rows, lookup, "code", "coupon", max_rows=1, rows_per_task=100).where("n = 1")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 7000 and max(sizes) < 2500
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def test_lines_are_moved_once_until_they_are_subscriptions(spark):
    fields = [f.name for f in PAYMENTS_SCHEMA]
    line = lambda no, sub, end: tuple({"line_no": no, "subscription_id": sub, "customer_id": 7, "end_raw": end}.get(c) for c in fields)
    # The third line of subscription 1 copies its first, so the last known expiry is that of the second.
    rows = [line(1, 1, "2024-01-01"), line(2, 1, "2024-02-01"), line(3, 1, "2024-01-01"), line(4, 2, None), line(5, 2, None), line(6, None, "2024-01-01")]
    payments = spark.createDataFrame(rows, PAYMENTS_SCHEMA)
    kept = lambda df: sorted(r.line_no for r in df.collect())
    assert kept(dedupe_subscription_lines(payments)) == kept(dedupe_subscription_lines(payments, rows_per_task=1)) == [1, 2, 4]
    subscriptions = deduped_subscriptions(payments)
    assert subscriptions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r.subscription_id: r.end_raw for r in subscriptions.collect()} == {1: "2024-02-01", 2: None}


def test_revenue_cohorts_hold_no_row_per_customer_and_month(spark):
    row = lambda customer, journey, first, last, amount: (customer, journey, dt.datetime(2024, 1, 5), first, last, amount)
    spans = spark.createDataFrame(
        [row(1, 1, 0, 2, 10.0), row(1, 1, 1, 3, 5.0), row(1, 2, 3, 3, 1.0), row(2, 1, 0, 0, 2.0)],
        "customer_id long, journey_no long, journey_start_ts timestamp_ntz, first_index int, last_index int, monthly_amount double",
    )
    ledger = spans.withColumn("month_index", F.explode(F.sequence("first_index", "last_index")))
    found = journey_cohort_revenue(ledger, spans)
    counted = {r.month_index: (r.customers, r.journeys, r.booked_revenue) for r in found.collect()}
    assert counted == {0: (2, 2, 12.0), 1: (1, 1, 15.0), 2: (1, 1, 15.0), 3: (1, 2, 6.0)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [x for x in plan.splitlines() if "Aggregate [" in x and "customer_id" in x.split("], [")[0] and "month_index" in x.split("], [")[0]]
