"""Hand-built inputs for the tenure distribution, journey cohort revenue and the chart's curve.

All rows are made up for the test and include odd ones: a null offer, a
null tenure, a customer with two journeys in one cohort month, annual and
weekly plans, and a segment value with too few points for the chart.
"""

import datetime as dt

import pytest
from pyspark.sql import types as T

from retentio.plans.cohorts import SEGMENT_CELL_COLUMNS
from retentio.plans.dashboard import pooled_segment_curve, segment_curve_chart
from retentio.plans.journeys import journey_cohort_revenue, tenure_distribution

TENURE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("journey_no", T.LongType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("offer_name", T.StringType()),
])


def test_tenure_distribution_counts_shares_and_survival(spark):
    rows = [
        (1, 1, 0, "A"), (2, 1, 2, "A"), (3, 1, 2, "B"), (4, 1, 5, "A"),
        (5, 1, 5, None), (6, 1, None, "B"), (1, 2, 2, "A"),
    ]
    out = tenure_distribution(spark.createDataFrame(rows, TENURE_SCHEMA))
    got = {(r.dimension, r.value, r.tenure): (r.journeys, r.share_pct, r.surviving_pct) for r in out.collect()}
    # All 7 journeys; an unknown tenure is counted but has no surviving share.
    assert got[("all", None, 0)] == (1, 14.29, 85.71)
    assert got[("all", None, 2)] == (3, 42.86, 71.43)
    assert got[("all", None, 5)] == (2, 28.57, 28.57)
    assert got[("all", None, None)] == (1, 14.29, None)
    # Offer A: tenures 0, 2, 2, 5; the null offer forms no group.
    assert got[("offer_name", "A", 0)] == (1, 25.0, 100.0)
    assert got[("offer_name", "A", 2)] == (2, 50.0, 75.0)
    assert got[("offer_name", "A", 5)] == (1, 25.0, 25.0)
    assert ("offer_name", None, 5) not in got
    assert sum(v[0] for k, v in got.items() if k[0] == "all") == 7


LEDGER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("journey_no", T.LongType()),
    T.StructField("journey_start_ts", T.TimestampType()),
    T.StructField("month_index", T.IntegerType()),
    T.StructField("monthly_amount", T.DoubleType()),
])


def test_journey_cohort_revenue_sums_per_cohort_month(spark):
    jan, jan_late, feb = dt.datetime(2023, 1, 3), dt.datetime(2023, 1, 28), dt.datetime(2023, 2, 1)
    rows = [
        # customer 1: two overlapping subscriptions in journey 1, and a second journey in the same cohort month
        (1, 1, jan, 0, 9.99), (1, 1, jan, 0, 10.0), (1, 1, jan, 1, 9.99),
        (1, 2, jan_late, 0, 5.0),
        # customer 2: an annual plan booked per month
        (2, 1, jan, 0, 10.0), (2, 1, jan, 1, 10.0),
        # customer 3: a refund month
        (3, 1, feb, 0, -9.99),
    ]
    out = journey_cohort_revenue(spark.createDataFrame(rows, LEDGER_SCHEMA))
    got = {(r.cohort, r.month_index): r for r in out.collect()}
    c0 = got[(dt.date(2023, 1, 1), 0)]
    assert (c0.customers, c0.journeys) == (2, 3)
    assert c0.booked_revenue == pytest.approx(34.99)
    assert c0.revenue_per_customer == pytest.approx(17.495)
    c1 = got[(dt.date(2023, 1, 1), 1)]
    assert (c1.customers, c1.journeys, c1.booked_revenue) == (2, 2, pytest.approx(19.99))
    f0 = got[(dt.date(2023, 2, 1), 0)]
    assert (f0.customers, f0.journeys, f0.booked_revenue) == (1, 1, pytest.approx(-9.99))
    assert len(got) == 3


def _cells(spark, rows):
    schema = T.StructType([
        T.StructField("dimension", T.StringType()), T.StructField("value", T.StringType()),
        T.StructField("cohort", T.DateType()), T.StructField("month_index", T.IntegerType()),
        T.StructField("initial_customers", T.LongType()), T.StructField("active_customers", T.LongType()),
        T.StructField("retention_pct", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema).select(*SEGMENT_CELL_COLUMNS)


def test_chart_drops_values_with_fewer_than_three_points(spark):
    c = dt.date(2023, 1, 1)
    rows = [("psp", "CB", c, m, 20, a, 100.0 * a / 20) for m, a in [(0, 20), (1, 15), (2, 12), (3, 10)]]
    rows += [("psp", "wallet", c, m, 10, a, 10.0 * a) for m, a in [(0, 10), (1, 8)]]
    cells = _cells(spark, rows)
    pooled = {r.value for r in pooled_segment_curve(cells).collect()}
    chart = segment_curve_chart(cells).collect()
    assert pooled == {"CB", "wallet"}
    assert {r.value for r in chart} == {"CB"}
    assert len(chart) == 26
    assert [r.rate_pct for r in chart if r.month_index <= 4] == [100.0, 75.0, 60.0, 50.0, None]
