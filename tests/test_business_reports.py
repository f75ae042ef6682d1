"""Subscriber movements, the coupon report and the intake of CSV exports, by results worked out by hand."""

import datetime as dt
import os
import tempfile
from retentio.operators.cleaning import clean_payment_lines
from retentio.plans.cohorts import cohort_retention_of_lines
from retentio.plans.coupons import coupon_loyalty
from retentio.plans.movements import MEASURES, subscriber_movements


def _day(text):
    return dt.datetime.fromisoformat(text)


def test_subscriber_movements(spark):
    start = _day("2024-01-05")
    rows = [
        # Two subscriptions in January, one of them dearer in February, none in March, back in April.
        (1, "2024-01-01", 10.0, start), (1, "2024-01-01", 5.0, start), (1, "2024-02-01", 18.0, start), (1, "2024-04-01", 4.0, _day("2024-04-30")),
        # A lower amount, then one without an amount; paid ahead to May.
        (2, "2024-02-01", 9.0, start), (2, "2024-03-01", 7.0, start), (2, "2024-04-01", None, start), (2, "2024-05-01", 7.0, start),
        (None, "2024-02-01", 99.0, start),
    ]
    ledger = spark.createDataFrame([(c, dt.date.fromisoformat(m), a, s) for c, m, a, s in rows], "customer_id bigint, month date, monthly_amount double, start_ts timestamp_ntz")
    found = {r.month.month: tuple(r[m] for m in MEASURES) for r in subscriber_movements(ledger).collect()}
    assert found == {
        1: (1, 1, 0, 0, 15.0, 15.0, 0.0, 0.0, 0.0, 0.0),
        2: (2, 1, 0, 0, 27.0, 9.0, 0.0, 3.0, 0.0, 0.0),
        3: (1, 0, 0, 1, 7.0, 0.0, 0.0, 0.0, 2.0, 18.0),
        4: (2, 0, 1, 0, 4.0, 0.0, 4.0, 0.0, 7.0, 0.0),
    }
    assert subscriber_movements(ledger.limit(0)).count() == 0


def test_coupon_report(spark):
    schema = "customer_id bigint, journey_no int, journey_id string, journey_start_ts timestamp_ntz, end_ts timestamp_ntz, is_new_journey boolean, coupon_code string"
    journeys = spark.createDataFrame([
        (1, 1, "1_1", _day("2024-01-10"), _day("2024-02-01"), True, " spring "),
        (1, 1, "1_1", _day("2024-01-10"), _day("2024-03-31"), False, "OTHER"),
        (1, 2, "1_2", _day("2024-08-01"), _day("2025-09-01"), True, "Spring"),
        (2, 1, "2_1", _day("2024-05-01"), _day("2024-09-01"), True, "SPRING"),
        (3, 1, "3_1", _day("2024-05-01"), _day("2024-05-02"), True, "gone"),
        (4, 1, "4_1", _day("2024-05-01"), _day("2024-05-02"), True, "  "),
    ], schema)
    coupons = spark.createDataFrame([
        ("SPRING", _day("2024-01-10"), _day("2024-02-01")), ("spring ", _day("2024-07-01"), None), ("Unused", None, None), (None, None, None),
    ], "coupon_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    found = {r.code: tuple(r)[1:] for r in coupon_loyalty(journeys, coupons).collect()}
    assert found == {
        "SPRING": (True, 3, 2, 100 / 3, 100 / 3, 1), "UNUSED": (True, 0, 0, None, None, 0),
        "GONE": (False, 1, 1, 100.0, 0.0, None), None: (None, 1, 1, 100.0, 0.0, None),
    }
    assert [tuple(r) for r in coupon_loyalty(journeys.limit(0), coupons.limit(0)).collect()] == [(None, None, 0, 0, None, None, None)]
