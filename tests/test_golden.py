"""Hand-built payment lines with results worked out by hand.

The rows are made up for the test. Customer 1 has a gap of 34 days between
monthly plans (same journey) and then a 90-day gap (new journey); customer
2 has a 35-day gap (new journey) and a missing monthly expiry (imputed);
customer 3 has only date parts for its order; customer 4 has an impossible
expiry (dropped); customer 6 has an expiry before its order.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retentio.operators.cleaning import clean_payment_lines, dedupe_payment_lines
from retentio.operators.collapse import collapse_subscriptions
from retentio.operators.journeys import journey_tenure, journeys_by_frequency
from retentio.operators.ledger import journey_ledger
from retentio.operators.repair import repair_audit, repair_subscription_dates
from retentio.plans.cohorts import cohort_retention, customer_months
from retentio.plans.journeys import journey_retention, journey_states
from retentio.plans.upgrades import revenue_upgrades
from retentio.plans.winback import winback_early_churners
from retentio.sources.schemas import PAYMENTS_SCHEMA


def _line(line_no, cust, sub, freq, start, end, revenue, psp=None, campaign=None, coupon=None,
          start_parts=None, end_parts=None):
    sp = start_parts or (tuple(int(x) for x in start.split("-")) if start else (None, None, None))
    ep = end_parts or (tuple(int(x) for x in end.split("-")) if end else (None, None, None))
    return (line_no, cust, sub, start, *sp, end, *ep, freq, "new", "web", psp, None, None, campaign, coupon,
            None, None, revenue, dt.datetime(2024, 1, 1))


ROWS = [
    _line(1, 1, 1, "monthly", "2023-01-15", "2023-02-15", "5,00"),
    _line(2, 1, 1, "monthly", "2023-02-15", "2023-03-15", "5,00", psp="wallet"),
    _line(3, 1, 1, "monthly", "2023-02-15", "2023-03-15", "5,00", psp="wallet"),
    _line(4, 1, 2, "monthly", "2023-04-18", "2023-05-18", "9,99", psp="wallet", coupon="CP1"),
    _line(5, 1, 3, "annual", "2023-08-16", "2024-08-16", "120,00", psp="wallet", campaign="été", coupon="CP1"),
    _line(6, 2, 4, "monthly", "2023-01-31", "2023-03-01", "9,99"),
    _line(7, 2, 5, "monthly", "2023-04-05", None, "9,99"),
    _line(8, 3, 6, "annual", None, "2024-03-01", "0,00", start_parts=(2023, 2, 1)),
    _line(9, 4, 7, "annual", "2023-02-10", None, "60,00", end_parts=(2023, 2, 30)),
    _line(10, 5, 8, "weekly", "2023-02-10", "2023-02-17", "2,50", coupon="CPX"),
    _line(11, 6, 9, "monthly", "2023-03-10", "2023-01-10", None),
]


@pytest.fixture(scope="module")
def payments(spark):
    return spark.createDataFrame(ROWS, PAYMENTS_SCHEMA)


def test_dedupe_keeps_first_copy(payments):
    out = dedupe_payment_lines(payments)
    assert out.count() == 10
    assert sorted(r[0] for r in out.select("line_no").collect()) == [1, 2, 4, 5, 6, 7, 8, 9, 10, 11]


def test_repair_methods(payments):
    subs = repair_subscription_dates(collapse_subscriptions(dedupe_payment_lines(payments)))
    got = {r["subscription_id"]: (r["repair_method"], r["end_ts"]) for r in subs.collect()}
    assert len(got) == 8 and 7 not in got
    assert got[6][0] == "reconstructed"
    assert got[5] == ("imputed", dt.datetime(2023, 5, 5))
    assert all(got[s][0] == "original" for s in (1, 2, 3, 4, 8, 9))
    audit = {r[0]: r[1] for r in repair_audit(collapse_subscriptions(dedupe_payment_lines(payments))).collect()}
    assert audit == {"original": 6, "reconstructed": 1, "imputed": 1, "dropped": 1, "total": 9}


def _journeys(payments):
    subs = repair_subscription_dates(collapse_subscriptions(dedupe_payment_lines(payments)))
    return journeys_by_frequency(subs)


def test_journeys_and_tenure(payments):
    tenure = {(r["customer_id"], r["journey_no"]): r["tenure"] for r in journey_tenure(_journeys(payments)).collect()}
    assert tenure == {(1, 1): 4, (1, 2): 12, (2, 1): 2, (2, 2): 1, (3, 1): 13, (5, 1): 0, (6, 1): -2}


def test_ledger_rows_and_retention(payments):
    ledger = journey_ledger(_journeys(payments))
    per_sub = {r[0]: r[1] for r in ledger.groupBy("subscription_id").count().collect()}
    assert per_sub == {1: 3, 2: 2, 3: 13, 4: 3, 5: 2, 6: 14, 8: 1}
    ret = {r["month_index"]: r["retention"] for r in journey_retention(ledger).collect()}
    assert ret[0] == 1.0 and ret[1] == ret[2] == 0.75
    assert all(ret[m] == 0.5 for m in range(3, 13)) and ret[13] == 0.25
    states = journey_states(ledger)
    assert states.count() == 6  # the reversed journey has no month-0 row


def test_winback_early_churners(payments):
    r = winback_early_churners(_journeys(payments)).first()
    assert (r["churners"], r["came_back"], r["came_back_pct"]) == (3, 1, 33.33)
    assert r["gap_count"] == 1 and r["gap_min"] == 35.0


def test_upgrades(payments):
    ups = sorted(r["subscription_id"] for r in revenue_upgrades(payments).collect())
    assert ups == [2, 3]


def test_customer_months_and_cells(payments):
    months = customer_months(clean_payment_lines(payments))
    assert months.count() == 36
    cells = {(r["cohort"], r["month_index"]): r["retention_pct"] for r in cohort_retention(months).collect()}
    jan, feb = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    assert all(cells[(jan, m)] == 100.0 for m in (0, 1, 2))
    assert (jan, 5) not in cells and (jan, 6) not in cells
    assert all(cells[(jan, m)] == 50.0 for m in list(range(3, 5)) + list(range(7, 20)))
    assert cells[(feb, 0)] == 100.0 and all(cells[(feb, m)] == 50.0 for m in range(1, 14))
    assert len(cells) == 32


def test_empty_input_gives_empty_tables(spark):
    empty = spark.createDataFrame([], PAYMENTS_SCHEMA)
    cells = cohort_retention(customer_months(clean_payment_lines(empty)))
    assert cells.count() == 0
    assert cells.columns == ["cohort", "month_index", "initial_customers", "active_customers", "retention_pct"]
    assert _journeys(empty).count() == 0
    assert F is not None


def test_customer_months_do_not_depend_on_the_size_of_line_numbers(spark, payments):
    offset = 10**18
    low = customer_months(clean_payment_lines(payments))
    shifted = payments.withColumn("line_no", F.col("line_no") + F.lit(offset))
    high = customer_months(clean_payment_lines(shifted)).withColumn("line_no", F.col("line_no") - F.lit(offset))
    assert sorted(low.collect()) == sorted(high.collect())
