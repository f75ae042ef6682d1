"""Generic relational helpers."""

import datetime as dt

from pyspark.sql import functions as F

from retentio.functions.dates import date_parts, month_label, parse_month_label
from retentio.operators.relational import (
    count_distinct_by,
    filter_cohorts,
    first_rows,
    keep_members,
    pivot_wide,
    project_report,
    sort_report,
    stack_tables,
    top_values,
    unpivot_long,
    value_counts,
    value_shares,
)


def _df(spark):
    return spark.createDataFrame(
        [(1, "a", "x", 2.0), (1, "a", None, 3.0), (2, "b", "x", 1.0), (3, None, "y", 5.0), (3, "b", "y", 1.0)],
        "k long, v string, w string, amt double",
    )


def test_counts_and_shares(spark):
    df = _df(spark)
    assert {r[0]: r[1] for r in count_distinct_by(df, ["v"], "k").collect()} == {"a": 1, "b": 2, None: 1}
    assert {r["v"]: r["count"] for r in value_counts(df, "v").collect()} == {"a": 2, "b": 2}
    assert value_counts(df, "v", keep_null=True).count() == 3
    shares = {r["v"]: r["pct"] for r in value_shares(df, "v").collect()}
    assert shares == {"a": 50.0, "b": 50.0}


def test_reshaping(spark):
    df = _df(spark)
    stacked = stack_tables({"one": df.select("k"), "two": df.select("k")}, tag="table")
    assert stacked.count() == 10 and stacked.columns == ["table", "k"]
    long = unpivot_long(df, ["k"], ["v", "w"])
    assert long.count() == 10 and long.where(F.col("value").isNull()).count() == 2
    wide = pivot_wide(long.where(F.col("k") == 2), ["k"], "attribute", ["v", "w"], "value")
    assert wide.first().asDict() == {"k": 2, "v": "b", "w": "x"}


def test_ordering_and_top_values(spark):
    df = _df(spark)
    assert [r["k"] for r in first_rows(df, ["amt", "k"], 2).collect()] == [2, 3]
    assert [r["amt"] for r in sort_report(df, ["k"], metric="amt").collect()][0] == 5.0
    top = top_values(df, "w", 1)
    assert [(r["w"], r["count"]) for r in top.collect()] == [("x", 2)]
    heavy = top_values(df, "w", 1, weight="amt")
    assert heavy.first()["w"] == "y"


def test_membership_projection_and_cohort_filters(spark):
    df = _df(spark)
    keys = spark.createDataFrame([(1,), (1,), (3,)], "k long")
    assert keep_members(df, keys, "k").count() == 4
    assert project_report(df, {"amt": "amount", "missing": "x"}).columns == ["amount"]
    assert project_report(df, {"amt": "amount"}, keep_rest=True).columns == ["amount", "k", "v", "w"]
    cells = spark.createDataFrame([(dt.date(2022, 5, 1),), (dt.date(2022, 6, 1),), (dt.date(2022, 7, 1),)],
                                  "cohort date")
    assert filter_cohorts(cells, up_to="2022-06-01").count() == 2
    assert filter_cohorts(cells, only="2022-07-01").count() == 1


def test_month_labels_and_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), "02/2021", "2021-13")], "d date, s string, bad string")
    r = df.select(month_label("d").alias("l"), parse_month_label("s").alias("p"), parse_month_label("bad").alias("b"),
                  *date_parts("d", "x")).first()
    assert r["l"] == "01/2024" and r["p"] == dt.date(2021, 2, 1) and r["b"] is None
    assert (r["x_year"], r["x_month"], r["x_day"]) == (2024, 1, 1)


def test_drop_incomplete_and_frequency_filter(spark):
    from retentio.operators.relational import drop_incomplete, filter_frequency

    df = spark.createDataFrame([("monthly", 1), ("Bimonthly", None), (None, 2), ("annual", 3)], "frequency string, x int")
    assert drop_incomplete(df, ["frequency", "x"]).count() == 2
    assert filter_frequency(df).count() == 2
    assert filter_frequency(df, exact=True).count() == 1
