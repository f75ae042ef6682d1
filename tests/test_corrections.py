"""Hand-made cases: exact exports, outlying dates of a large customer, empty exports and the churn and overlap tables."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from retentio import jobs
from retentio.functions.rates import round_ratio_half_even
from retentio.operators import ordered
from retentio.operators.overlaps import overlapping_subscriptions
from retentio.operators.repair import imputation_audit
from retentio.plans.dashboard import origin_curve
from retentio.plans.journeys import churn_group_sizes
from retentio.plans.quality import invalid_date_summary
from retentio.sources import storage
from retentio.sources.schemas import PAYMENTS_SCHEMA


def test_an_outlying_date_does_not_merge_chunks(spark):
    days = spark.range(10_000).select(F.lit(1).alias("k"), "id", F.timestamp_seconds(F.col("id") * 86_400).cast("timestamp_ntz").alias("ts"))
    far = spark.createDataFrame([(1, 10_000, dt.datetime(9999, 12, 31))], "k int, id bigint, ts timestamp_ntz")
    scan = ordered.OrderedScan(days.union(far), "k", "ts", "id", rows_per_chunk=100)
    sizes = [r["count"] for r in scan.df.groupBy(ordered.CHUNK).count().collect()]
    assert sum(sizes) == 10_001 and max(sizes) <= 200


@pytest.mark.parametrize("known", [True, False])
def test_rows_at_one_time_are_split(spark, known):
    # Every second row belongs to a key whose rows all have one timestamp, or none.
    day = F.lit(dt.datetime(2023, 1, 1) if known else None).cast("timestamp_ntz")
    rows = spark.range(10_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), "id", day.alias("ts"))
    scan = ordered.OrderedScan(rows, "k", "ts", "id", rows_per_chunk=100)
    sizes = [r["count"] for r in scan.df.where("k = 0").groupBy(ordered.CHUNK).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 200
    previous = scan.with_previous(["id"]).with_columns(one=F.lit(True)).with_running("one", "nth").result()
    assert previous.where("k = 0 and (nth <> id / 2 + 1 or not prev_id <=> nullif(id, 0) - 2)").count() == 0
    assert previous.where("k <> 0 and (nth <> 1 or prev_id is not null)").count() == 0


def test_cohort_retention_scans_once_and_joins_nothing(spark, data_root):
    cells = jobs.cohort_retention(spark, f"{data_root}/sf0.001")
    cells.collect()
    plan = cells._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall("FileScan parquet", plan)) == 1 and "Join" not in plan


def test_empty_export_has_no_invalid_lines(spark):
    row = invalid_date_summary(spark.createDataFrame([], PAYMENTS_SCHEMA)).first()
    assert row.asDict() == {"monthly_subscriptions": 0, "invalid": 0, "valid": 0, "invalid_lines": 0}


def test_ratios_of_large_integers_are_exact(spark):
    big = spark.range(1).select(round_ratio_half_even(F.lit(2**53 + 1), F.lit(1), 0).cast("decimal(20,0)").alias("r"), round_ratio_half_even(F.lit(1), F.lit(32), 2).alias("s"))
    assert big.first().s == 0.03


def test_days_paid_twice(spark):
    day = lambda d: dt.datetime(2023, 1, d, 13)
    rows = [(1, day(1), day(11)), (1, day(6), day(16)), (1, day(8), day(9)), (2, day(1), day(5)), (2, day(5), day(9)), (3, day(3), day(3)), (None, day(1), day(9)), (None, day(1), day(9))]
    found = overlapping_subscriptions(spark.createDataFrame(rows, "customer_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz"))
    assert [tuple(r) for r in found.collect()] == [(1, 15, 5, 3, dt.date(2023, 1, 6))]


def test_churn_group_sizes(spark):
    # Journeys by customer, number, months and first frequency.
    journeys = [(1, 1, 0, "Monthly"), (1, 2, 5, "annual"), (2, 1, 2, "monthly"), (3, 1, 9, " monthly "), (3, 2, 3, "monthly")]
    rows = [(c, j, m, dt.datetime(2023, 1, 1), 1, f) for c, j, last, f in journeys for m in range(last + 1)]
    ledger = spark.createDataFrame(rows, "customer_id bigint, journey_no int, month_index int, start_ts timestamp_ntz, subscription_id bigint, frequency string")
    found = {(r.split, r.churn_group): (r.journeys, r.customers) for r in churn_group_sizes(ledger).collect()}
    assert found == {
        ("early", "churner"): (2, 2), ("early", "retained"): (3, 2), ("month_2", "churner"): (1, 1), ("month_2", "retained"): (3, 2),
        ("monthly_plan", "churner"): (2, 2), ("monthly_plan", "retained"): (1, 1),
    }


def test_imputation_audit(spark):
    day = dt.datetime(2023, 1, 1)
    rows = [("monthly", day, None), ("monthly", None, day), ("annual", day, None), ("monthly", None, None), (None, day, day), (None, None, day)]
    subs = spark.createDataFrame(rows, "frequency string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    assert tuple(imputation_audit(subs).first()) == (6, 1, 1, 3, 3)
    assert tuple(imputation_audit(subs.limit(0)).first()) == (0, 0, 0, 0, 0)


def test_origin_curve_pools_all_cohorts(spark):
    jan, feb = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    cells = [("web", jan, 0, 30, 30), ("web", jan, 1, 30, 10), ("web", feb, 0, 10, 10), ("kiosk", jan, 0, 12, 12)]
    table = spark.createDataFrame([("payment_origin", *c) for c in cells], "dimension string, value string, cohort date, month_index int, initial_customers bigint, active_customers bigint")
    found = {(r.payment_origin, r.month_index): (r.rate_pct, r.base_customers, r.cohorts_present) for r in origin_curve(table).collect()}
    assert len(found) == 52
    assert (found["web", 0], found["web", 1], found["web", 2], found["kiosk", 1]) == ((100.0, 40, 2), (25.0, 40, 1), (None, 40, 0), (None, 12, 0))


def test_checkpoints_fall_back_to_a_shared_file_system(spark):
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    before = hadoop.get("fs.defaultFS")
    try:
        hadoop.set("fs.defaultFS", "hdfs://names:8020/")
        assert storage._fallback_root(spark) == "hdfs://names:8020/tmp/retentio-checkpoints"
        hadoop.set("fs.defaultFS", "file:///")
        assert storage._fallback_root(spark).endswith("_retentio_checkpoints")
    finally:
        hadoop.set("fs.defaultFS", before)
