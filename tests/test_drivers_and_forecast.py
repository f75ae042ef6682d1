"""Churn drivers against a direct minimisation, the forecast against what came true, and worked-out findings and revenue."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio import jobs
from retentio.plans.churn_drivers import DRIVERS, churn_drivers
from retentio.plans.forecast import retention_forecast
from retentio.plans.quarantine import judged_lines
from retentio.plans.revenue import booked_lines, revenue_recognition
from retentio.sources.schemas import PAYMENT_COLUMNS, PAYMENTS_SCHEMA
from retentio.sources.tables import load_payments

TENURES = "journey_start_ts timestamp_ntz, tenure int, " + ", ".join(f"{a} string" for a in DRIVERS)


def _lines(spark, *rows):
    """Made-up payment lines: only the named columns are filled."""
    return spark.createDataFrame([tuple({"line_no": i, **row}.get(c) for c in PAYMENT_COLUMNS) for i, row in enumerate(rows)], PAYMENTS_SCHEMA)


def _newton(rows):
    """Effects per (attribute, value) that minimise the penalised loss, by Newton steps on a dense matrix."""
    names = sorted({(a, v) for r in rows for a, v in zip(DRIVERS, r[2:]) if v is not None})
    x = np.array([[1.0] + [float(r[2 + DRIVERS.index(a)] == v) for a, v in names] for r in rows])
    y = np.array([float(r[1] <= 2) for r in rows])
    penalty = np.diag([0.0] + [1.0] * len(names))
    w = np.zeros(len(names) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    return dict(zip(names, np.exp(w[1:])))


def test_churn_drivers_minimise_the_joint_loss(spark):
    rng, day = np.random.default_rng(1), dt.datetime(2023, 1, 5)
    rows = []
    for _ in range(600):
        source = ["ads", "ads ", "friend", None][rng.integers(4)]
        # Offer B is sold by ads, which bring the churn.
        offer = "B" if rng.random() < (0.8 if source == "ads" else 0.2) else "A b"
        early = rng.random() < (0.7 if source == "ads" else 0.2)
        rows.append((day, 1 if early else 9, offer, "monthly", None, ["x", "y"][rng.integers(2)], source))
    late = [(dt.datetime(2023, 4, 1), 0, "late", None, None, None, None), (dt.datetime(2023, 2, 1), 0, "late", None, None, None, None)]
    found = {(r.attribute, r.value): r for r in churn_drivers(spark.createDataFrame(rows + late, TENURES)).collect()}
    expected = _newton(rows)
    assert found.keys() == expected.keys()
    for key, ratio in expected.items():
        having = [r for r in rows if r[2 + DRIVERS.index(key[0])] == key[1]]
        assert abs(found[key].odds_ratio / ratio - 1) < 1e-3
        assert (found[key].journeys, found[key].churned) == (len(having), sum(r[1] <= 2 for r in having))
    assert churn_drivers(spark.createDataFrame([r for r in rows if r[1] > 2], TENURES)).count() == 0
    assert churn_drivers(spark.createDataFrame([], TENURES)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_churn_drivers_of_an_export(spark, data_root, folder):
    tenures = jobs.journey_tenure(spark, f"{data_root}/{folder}").select("journey_start_ts", "tenure", *DRIVERS).collect()
    latest = max(r.journey_start_ts for r in tenures)
    settled = [tuple(r) for r in tenures if (latest.year - r[0].year) * 12 + latest.month - r[0].month >= 3]
    expected = _newton(settled)
    found = {(r.attribute, r.value): r.odds_ratio for r in jobs.churn_drivers(spark, f"{data_root}/{folder}").collect()}
    assert found.keys() == expected.keys() and all(abs(found[k] / expected[k] - 1) < 1e-3 for k in expected)


def test_forecast_comes_true(spark, data_root):
    payments = load_payments(spark, f"{data_root}/sf0.1")
    rows = retention_forecast(payments).toPandas()
    assert not rows.duplicated(["cohort", "month"]).any() and (rows.groupby("cohort").size() == 12).all()
    assert rows.expected_customers.notna().all() and (rows.expected_customers >= 0).all()
    actual = rows.actual_customers.astype(float)
    assert actual.sum() > 10_000 and abs(rows.expected_customers.sum() / actual.sum() - 1) < 0.05
    known = jobs.cohorts.cohort_retention_of_lines(jobs.cleaning.clean_payment_lines(payments.where("exported_at < '2024-01-01'")))
    last = known.where("add_months(cohort, month_index) = date'2023-12-01'").select("cohort", "active_customers").toPandas()
    repeated = rows.cohort.map(last.set_index("cohort").active_customers).fillna(0)
    assert (rows.expected_customers - actual).abs().sum() < 0.4 * (repeated - actual).abs().sum()


def test_forecast_sees_no_later_line(spark, data_root):
    payments = load_payments(spark, f"{data_root}/sf0.001")
    expected = lambda lines: sorted((r.cohort, r.month, r.expected_customers) for r in retention_forecast(lines, "2023-06-01").collect())
    assert expected(payments) == expected(payments.where(F.col("exported_at") < "2023-06-01"))
    assert retention_forecast(payments.limit(0)).count() == 0


def test_each_finding(spark):
    sound = {"customer_id": 1, "subscription_id": 1, "start_raw": "2023-01-05", "end_raw": "2023-02-05", "revenue_raw": "9,99"}
    lines = _lines(
        spark, sound, sound, sound | {"customer_id": None, "subscription_id": None}, sound | {"start_raw": "n.d.", "frequency": "monthly"},
        sound | {"end_raw": None}, sound | {"end_raw": None, "frequency": "Monthly"}, sound | {"end_raw": "2023-01-04"},
        sound | {"revenue_raw": "1.234,50"}, sound | {"revenue_raw": None}, {"frequency": "monthly"},
    )
    judged = judged_lines(lines)
    assert judged.drop("findings").exceptAll(lines).count() == 0 and judged.count() == 10
    assert {r.line_no: r.findings for r in judged.collect() if r.findings} == {
        1: ["copy"], 2: ["no_subscription", "no_customer"], 3: ["no_start"], 4: ["no_end"], 6: ["reversed"], 7: ["bad_revenue"],
        9: ["no_subscription", "no_customer", "no_start", "no_end"],
    }


def test_revenue_by_service_days(spark):
    lines = _lines(
        spark,
        {"start_raw": "2023-01-30", "end_raw": "2023-04-10", "revenue_raw": "70"},
        {"start_raw": "2023-01-31", "end_raw": "2023-01-01", "revenue_raw": "-5"},
        {"start_raw": "2023-05-01", "end_raw": "9999-12-31", "revenue_raw": "0"},
        {"start_raw": "2023-05-02", "revenue_raw": "3,5"},
        {"start_raw": "2023-05-03"}, {"revenue_raw": "1"}, {},
    )
    booked = booked_lines(lines)
    found = [(r.month.month, round(r.cash, 6), round(r.earned, 6), round(r.deferred, 6)) for r in revenue_recognition(booked).orderBy("month").collect()]
    assert found == [(1, 65, -3, 68), (2, 0, 28, 40), (3, 0, 31, 9), (4, 0, 9, 0), (5, 3.5, 3.5, 0)]
    assert {r.line_no: r.left_out for r in booked.collect() if r.left_out} == {4: "no amount", 5: "no order day", 6: "no order day, no amount"}
    assert revenue_recognition(booked_lines(lines.limit(0))).count() == 0
