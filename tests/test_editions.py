"""Reports are published as a whole; the cohort page and restatements are built on them."""

import datetime as dt

import pytest

from retentio.plans.dashboard import cohort_choices
from retentio.plans.reports import restated_cells


def test_restatement_lists_changed_and_one_sided_cells(spark):
    schema = "cohort date, month_index int, initial_customers bigint, active_customers bigint, retention_pct double"
    may, june = dt.date(2023, 5, 1), dt.date(2023, 6, 1)
    old = spark.createDataFrame([(may, 0, 4, 4, 100.0), (may, 1, 4, 2, 50.0), (may, 2, 4, 1, 25.0)], schema)
    new = spark.createDataFrame([(may, 0, 4, 4, 100.0), (may, 1, 4, 3, 75.0), (june, 0, 1, 1, 100.0)], schema)
    got = sorted(tuple(r) for r in restated_cells(old, new).collect())
    assert got == [(may, 1, 4, 4, 2, 3, 50.0, 75.0), (may, 2, 4, None, 1, None, 25.0, None), (june, 0, None, 1, None, 1, None, 100.0)]
    assert restated_cells(old, old).count() == 0


def test_cohort_page_shows_months_in_order(spark):
    months = [dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2023, 2, 1)]
    rates = ", ".join(f"retention_{m}m double" for m in (1, 3, 6, 12, 18, 24))
    summary = spark.createDataFrame([(m, 128 + i, 50.0, *[None] * 5) for i, m in enumerate(months)], f"cohort date, cohort_size bigint, {rates}")
    rows = cohort_choices(summary, n=2).collect()
    assert [(r.position, r.cohort_label, r.cohort_size) for r in rows if r.choice == "all"] == [(1, "02/2023", 130), (2, "12/2023", 128)]
    (row,) = cohort_choices(summary, "01/2024").collect()
    assert (row.choice_label, row.position, row.cohort_label, row.retention_1m, row.retention_3m) == ("01/2024 (129 clients)", 1, "01/2024", 50.0, None)
    assert cohort_choices(summary, "1/2024").count() == 0
