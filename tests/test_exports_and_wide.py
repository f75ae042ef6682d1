"""The ledger export and the wide journey retention, checked by exact round trips and brute force.

The ledger export is read back from the CSV it wrote and compared with the
returned table; its month starts are recomputed in plain Python from the
journeys it was built on. The wide retention is unpivoted back and compared
with the long table it was pivoted from.
"""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retentio import jobs
from retentio.operators.cleaning import dedupe_payment_lines, join_coupons
from retentio.operators.collapse import collapse_subscriptions
from retentio.operators.journeys import journeys_fixed_gap
from retentio.operators.ordered import rows_per_key
from retentio.sources.storage import output_root
from retentio.sources.tables import load_coupons, load_payments


def _next_month(d):
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def _month_starts(start, end):
    """First days of months within [start, end] by calendar day; the start month when there are none."""
    if start is None or end is None:
        return []
    d0, d1 = start.date(), end.date()
    m = d0 if d0.day == 1 else _next_month(d0)
    out = []
    while m <= d1:
        out.append(m)
        m = _next_month(m)
    return out or [dt.date(d0.year, d0.month, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_export_round_trips_and_matches_brute_force(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    root = os.path.join(output_root(spark), "subscription_ledger")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    ledger = jobs.subscription_ledger_export(spark, data)
    (run,) = set(os.listdir(root)) - before

    key = ["subscription_id", "month", "month_index"]
    back = spark.read.option("header", True).csv(os.path.join(root, run))
    assert back.columns == ledger.columns
    got = Counter(tuple(r) for r in back.select(*key).collect())
    want = Counter((str(r[0]), str(r[1]), str(r[2])) for r in ledger.select(*key).collect())
    assert got == want and sum(want.values()) > 0

    payments = load_payments(spark, data)
    lines = join_coupons(dedupe_payment_lines(payments), load_coupons(spark, data))
    js = journeys_fixed_gap(collapse_subscriptions(lines), key_bound=rows_per_key(payments, "customer_id"))
    brute = Counter(
        (r.subscription_id, m)
        for r in js.select("subscription_id", "start_ts", "end_ts").collect()
        for m in _month_starts(r.start_ts, r.end_ts)
    )
    assert Counter((r[0], r[1]) for r in ledger.select("subscription_id", "month").collect()) == brute


def test_wide_journey_retention_round_trips_to_long(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    wide = jobs.journey_retention_wide(spark, data)
    long = jobs.journey_retention_by_segment(spark, data).where(F.col("attribute") == "offer_name")
    values = [c for c in wide.columns if c != "month_index"]
    back = {(r["month_index"], v): r[v] for r in wide.collect() for v in values}
    want = {(r["month_index"], r["value"]): r["retention"] for r in long.collect()}
    assert sorted(values) == sorted({v for _, v in want}) and len(values) > 0
    assert back.keys() == want.keys()
    for k, v in want.items():
        assert back[k] == pytest.approx(v, rel=1e-12, abs=0), k
