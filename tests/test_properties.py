"""Properties that hold for any input: schema checks, partitioning and order invariance, shares."""

import os

import pytest
from pyspark.sql import functions as F

from retentio.operators.cleaning import clean_payment_lines
from retentio.operators.journeys import journey_tenure, journeys_by_frequency
from retentio.plans.cohorts import cohort_retention, customer_months, segment_retention
from retentio.plans.journeys import journey_states, loyalty_profile
from retentio.plans.subscriptions import repaired_subscriptions
from retentio.operators.ledger import journey_ledger
from retentio.sources.schemas import PAYMENTS_SCHEMA, SchemaError, conform
from retentio.sources.tables import load_payments


def test_missing_declared_column_is_refused(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "payments.parquet")).drop("end_raw")
    with pytest.raises(SchemaError):
        conform(raw, PAYMENTS_SCHEMA, "payments")


def test_text_columns_are_cast_to_declared_types(spark):
    df = spark.createDataFrame([("1", "2", "x")], "line_no string, customer_id string, other string")
    for name in PAYMENTS_SCHEMA.fieldNames():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    out = conform(df, PAYMENTS_SCHEMA, "payments")
    assert out.schema == PAYMENTS_SCHEMA
    assert out.first()["customer_id"] == 2


def test_cells_do_not_depend_on_partitioning_or_order(spark, data_root):
    payments = load_payments(spark, os.path.join(data_root, "odd"))
    a = sorted(cohort_retention(customer_months(clean_payment_lines(payments))).collect())
    shuffled = payments.repartition(13, "subscription_id").orderBy(F.rand(11))
    b = sorted(cohort_retention(customer_months(clean_payment_lines(shuffled))).collect())
    assert a == b
    assert all(r["retention_pct"] == 100.0 for r in a if r["month_index"] == 0)


def test_segment_rates_may_exceed_100_but_month_0_is_100(spark, data_root):
    months = customer_months(clean_payment_lines(load_payments(spark, os.path.join(data_root, "odd"))))
    seg = segment_retention(months)
    assert seg.where((F.col("month_index") == 0) & (F.col("retention_pct") != 100.0)).count() == 0
    assert seg.where(F.col("initial_customers") < 10).count() == 0


def test_journeys_do_not_depend_on_order_and_tenures_agree(spark, data_root):
    payments = load_payments(spark, os.path.join(data_root, "odd"))
    subs = repaired_subscriptions(payments)
    a = sorted(journeys_by_frequency(subs).select("subscription_id", "journey_no", "journey_start_ts").collect())
    b = sorted(journeys_by_frequency(subs.repartition(5).orderBy(F.rand(2)), rows_per_chunk=50)
               .select("subscription_id", "journey_no", "journey_start_ts").collect())
    assert a == b
    js = journeys_by_frequency(subs)
    from_ledger = {(r[0], r[1]): r[2] for r in journey_states(journey_ledger(js)).select(
        "customer_id", "journey_no", "tenure").collect()}
    closed_form = {(r[0], r[1]): r[2] for r in journey_tenure(js).select("customer_id", "journey_no", "tenure").collect()}
    reversed_journeys = {
        (r[0], r[1]) for r in js.where(F.trunc(F.col("end_ts").cast("date"), "month")
                                       < F.trunc(F.col("start_ts").cast("date"), "month"))
        .select("customer_id", "journey_no").collect()
    }
    # On journeys of well-formed intervals, expansion and closed form give the same tenure.
    checked = {k: v for k, v in from_ledger.items() if k not in reversed_journeys}
    assert checked and all(closed_form[k] == v for k, v in checked.items())


def test_uncut_loyalty_shares_sum_to_100(spark, data_root):
    payments = load_payments(spark, os.path.join(data_root, "sf0.001"))
    states = journey_states(journey_ledger(journeys_by_frequency(repaired_subscriptions(payments))))
    prof = loyalty_profile(states, k=10**6)
    sums = prof.groupBy("attribute").agg(F.sum("loyal_pct").alias("s")).collect()
    # each share is rounded to 2 decimals, so the sum may drift by a few hundredths
    assert all(abs(r["s"] - 100.0) < 0.5 for r in sums)


def test_pooled_curve_min_points(spark, data_root):
    from retentio.plans.dashboard import pooled_segment_curve

    months = customer_months(clean_payment_lines(load_payments(spark, os.path.join(data_root, "sf0.001"))))
    seg = segment_retention(months)
    full = pooled_segment_curve(seg)
    kept = pooled_segment_curve(seg, min_points=3)
    counts = {(r[0], r[1]): r[2] for r in full.groupBy("dimension", "value").agg(F.count("rate_pct")).collect()}
    expected = sum(26 for c in counts.values() if c >= 3)
    assert kept.count() == expected
    assert pooled_segment_curve(seg, min_points=27).count() == 0
