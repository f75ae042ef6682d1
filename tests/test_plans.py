"""Physical plans keep to the scale rules, and approximate statistics stay within their bound."""

import os
import re

from pyspark.sql import functions as F

from retentio import jobs
from retentio.operators.cleaning import clean_payment_lines
from retentio.operators.journeys import journeys_by_frequency
from retentio.plans.cohorts import customer_months, revenue_describe
from retentio.plans.subscriptions import repaired_subscriptions
from retentio.sources.tables import load_payments


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_analysis(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for name in ["cohort_retention", "segment_retention", "journey_retention_by_segment", "loyalty_profile",
                 "winback_early_churners", "invalid_date_profile", "journeys_by_frequency"]:
        plan = _plan(getattr(jobs, name)(spark, data_dir))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_coupon_lookup_is_broadcast(spark, data_root):
    plan = _plan(jobs.payment_lines_with_coupons(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.cohort_retention(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "paid_date_raw" not in plan and "custom_discount" not in plan and "exported_at" not in plan


def test_journey_windows_share_one_exchange(spark, data_root):
    payments = load_payments(spark, os.path.join(data_root, "sf0.001"))
    js = journeys_by_frequency(repaired_subscriptions(payments))
    plan = _plan(js)
    # Exchanges keyed by the customer alone: the lag, running count and journey start share one.
    assert len(re.findall(r"Exchange hashpartitioning\(customer_id#\d+L, \d+\)", plan)) == 1


def test_approximate_quartiles_within_rank_bound(spark, data_root):
    months = customer_months(clean_payment_lines(load_payments(spark, os.path.join(data_root, "sf0.01"))))
    exact = revenue_describe(months).first()
    approx = revenue_describe(months, approx=True).first()
    for c in ("n", "mean", "stddev", "min", "max"):
        assert abs(exact[c] - approx[c]) <= 1e-9 * max(1.0, abs(exact[c]))
    values = sorted(float(r[0]) for r in months.select(F.coalesce("revenue", F.lit(0))).collect())
    n = len(values)
    for c, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
        target = p * (n - 1)
        ranks = [i for i, v in enumerate(values) if v == approx[c]]
        assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n, c


def test_journey_and_curve_queries_compute_their_pipeline_once(spark, data_root):
    # A DataFrame used by two branches of one plan is recomputed from the scan
    # unless Spark finds an identical exchange; these queries must scan the export once.
    data_dir = os.path.join(data_root, "sf0.001")
    for name in ["journey_initial_state", "journey_retention", "journey_returns", "early_churn_profile",
                 "loyalty_profile", "tenure_group_sizes", "short_subscription_report", "cohort_curve",
                 "pooled_segment_curve", "weighted_segment_curve", "segment_curve_chart"]:
        df = getattr(jobs, name)(spark, data_dir)
        df.write.format("noop").mode("overwrite").save()
        scans = re.findall(r"FileScan parquet \[line_no", _plan(df))
        assert len(scans) <= 1, f"{name}: the export is scanned {len(scans)} times"
