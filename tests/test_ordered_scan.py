"""The chunked ordered scan must equal a plain per-customer scan and a brute-force loop.

Small chunks force every customer with more than a handful of
subscriptions through the split path: chunk boundaries, null order dates
(split by id ranges), equal timestamps, null expiries and overlaps.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from retentio.operators.journeys import journeys_by_frequency, subscription_gaps
from retentio.operators.ordered import OrderedScan, rows_per_key

SCHEMA = "subscription_id long, customer_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, frequency string"


def _random_subs(seed=7, customers=6, per_customer=(1, 60)):
    rnd = random.Random(seed)
    rows, sid = [], 0
    base = dt.datetime(2020, 1, 1)
    for c in range(1, customers + 1):
        n = rnd.randint(*per_customer) if c > 1 else 200  # customer 1 is the hot one
        for _ in range(n):
            sid += 1
            start = None if rnd.random() < 0.08 else base + dt.timedelta(days=rnd.randint(0, 900),
                                                                          seconds=rnd.choice([0, 0, 43200]))
            if start is not None and rnd.random() < 0.1:
                start = base + dt.timedelta(days=100)  # many equal timestamps
            end = None
            if start is not None and rnd.random() > 0.05:
                end = start + dt.timedelta(days=rnd.choice([-3, 7, 30, 31, 365, 60]))
            freq = rnd.choice(["monthly", "annual", None, "Monthly", "weekly"])
            rows.append((sid, c, start, end, freq))
    rnd.shuffle(rows)
    return rows


def _brute_force(rows):
    by_c = {}
    for r in rows:
        by_c.setdefault(r[1], []).append(r)
    out = {}
    for c, rs in by_c.items():
        rs.sort(key=lambda r: (r[2] is None, r[2] or dt.datetime.min, r[0]))
        prev_end, jn, jstart = None, 0, None
        for r in rs:
            sid, _, start, end, freq = r
            gap = None
            if prev_end is not None and start is not None:
                gap = (start - prev_end).total_seconds() // 86400
            thr = 35 if freq and "monthly" in freq.lower() else 90
            new = gap is None or gap >= thr
            if new:
                jn += 1
                jstart = start
            out[sid] = (prev_end, None if gap is None else int(gap), new, jn, jstart)
            prev_end = end
    return out


def _collect(df):
    return {
        r["subscription_id"]: (r["prev_end_ts"], r["gap_days"], r["is_new_journey"], r["journey_no"],
                               r["journey_start_ts"])
        for r in df.collect()
    }


def test_split_scan_matches_plain_and_brute_force(spark):
    rows = _random_subs()
    subs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = _brute_force(rows)
    split = _collect(journeys_by_frequency(subs, rows_per_chunk=7))
    plain = _collect(journeys_by_frequency(subs, rows_per_chunk=10**9))
    assert plain == expected
    assert split == expected


def test_split_is_used_for_hot_keys(spark):
    subs = spark.createDataFrame(_random_subs(seed=3), SCHEMA)
    scan = OrderedScan(subs, "customer_id", "start_ts", "subscription_id", rows_per_chunk=7)
    assert scan.split
    chunks = scan.df.where("customer_id = 1").select("_chunk").distinct().count()
    assert chunks > 5


def test_key_bound_skips_statistics_when_no_key_is_hot(spark):
    subs = spark.createDataFrame(_random_subs(seed=5, customers=4, per_customer=(1, 5))[:20], SCHEMA)
    bound = rows_per_key(subs, "customer_id")
    scan = OrderedScan(subs, "customer_id", "start_ts", "subscription_id", rows_per_chunk=1000, key_bound=bound)
    assert not scan.split


def test_gaps_round_down_and_follow_previous_row(spark):
    t = dt.datetime
    rows = [
        (1, 1, t(2023, 1, 1), t(2023, 12, 31), "annual"),
        (2, 1, t(2023, 2, 1), t(2023, 3, 1), "monthly"),     # inside the first: gap is negative
        (3, 1, t(2023, 4, 5, 12), t(2023, 5, 5), "monthly"),  # 35.5 days after the *previous* row's end
        (4, 2, t(2023, 1, 1), None, "monthly"),
        (5, 2, t(2023, 3, 1), t(2023, 4, 1), "monthly"),      # previous end null: gap null
    ]
    df = subscription_gaps(spark.createDataFrame(rows, SCHEMA), rows_per_chunk=1)
    got = {r["subscription_id"]: r["gap_days"] for r in df.collect()}
    assert got == {1: None, 2: -333, 3: 35, 4: None, 5: None}


def test_running_count_across_chunks_with_null_dates(spark):
    t = dt.datetime
    rows = [(i, 1, None, None, None) for i in range(1, 30)] + [
        (100 + i, 1, t(2021, 1, 1) + dt.timedelta(days=40 * i), t(2021, 1, 1) + dt.timedelta(days=40 * i + 30),
         "monthly") for i in range(20)
    ]
    df = journeys_by_frequency(spark.createDataFrame(rows, SCHEMA), rows_per_chunk=4)
    got = {r["subscription_id"]: r["journey_no"] for r in df.collect()}
    # 20 dated subscriptions 10 days apart form one journey; each undated one is its own journey after it.
    assert {got[100 + i] for i in range(20)} == {1}
    assert sorted(got[i] for i in range(1, 30)) == list(range(2, 31))
    assert df.where(F.col("is_new_journey")).count() == 30
