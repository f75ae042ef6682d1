"""Counting by the ends of spans against counting point by point."""

import random
import datetime as dt

from pyspark.sql import functions as F

from retentio.operators.coverage import count_covering, disjoint_spans
from retentio.plans.cohorts import cohort_retention_of_lines


def test_counts_equal_a_count_of_every_point(spark):
    dice = random.Random(3)
    rows = [(g, [(a := dice.randrange(30), a + dice.randrange(8)) for _ in range(dice.randrange(6))]) for g in "xyz" for _ in range(40)]
    table = spark.createDataFrame(rows, "g string, spans array<struct<first:int,last:int>>")
    spans = table.select("g", F.inline(disjoint_spans("spans")))
    got = {(r.g, r.at): r.n for r in count_covering(spans, ["g"], "at", "n").collect()}
    want = {}
    for g, pairs in rows:
        for point in {p for a, b in pairs for p in range(a, b + 1)}:
            want[g, point] = want.get((g, point), 0) + 1
    assert got == want
    assert count_covering(spans.limit(0), [], "at", "n").count() == 0
    odd = count_covering(spark.createDataFrame([(1, 3, True), (2, 5, False)], "first int, last int, known boolean"), [], "at", "n", F.col("known"))
    assert {r.at: r.n for r in odd.collect()} == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0}


def test_an_expiry_in_the_far_future_is_no_long_list_per_customer(spark):
    far, day = dt.datetime(9999, 12, 31), dt.datetime(2023, 1, 15)
    lines = spark.range(2000).select(F.col("id").alias("customer_id"), F.lit(day).cast("timestamp_ntz").alias("start_ts"), F.lit(far).cast("timestamp_ntz").alias("end_ts"))
    cells = cohort_retention_of_lines(lines).collect()
    months = (9999 - 2023) * 12 + 12
    assert len(cells) == months and {(c.initial_customers, c.active_customers, c.retention_pct) for c in cells} == {(2000, 2000, 100.0)}
