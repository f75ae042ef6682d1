"""Column expressions: dates, amounts, exact rounding, labels."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retentio.functions import (
    days_between,
    is_monthly,
    mean_of_rounded,
    month_index,
    monthly_amount,
    parse_amount,
    part_timestamp,
    percent_half_even,
    revenue_band,
    round_ratio_half_even,
    text_label,
    text_timestamp,
)


def test_text_timestamp_accepts_only_two_layouts(spark):
    texts = ["2023-01-15", "2023-03-24 16:15:08", "2023-02-30", "0000-00-00", "n.d.", "NA", "",
             "15/01/2023", "2023-01-15T10:00:00", "2023-01-01 10:00:60", "2023", " 2023-01-15", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(text_timestamp("s")).collect()]
    assert got == [dt.datetime(2023, 1, 15), dt.datetime(2023, 3, 24, 16, 15, 8)] + [None] * 11


def test_part_timestamp_rejects_impossible_dates(spark):
    df = spark.createDataFrame([(2023, 2, 28), (2023, 2, 30), (2024, 2, 29), (None, 1, 1), (2023, 13, 1)],
                               "y int, m int, d int")
    got = [r[0] for r in df.select(part_timestamp("y", "m", "d")).collect()]
    assert got == [dt.datetime(2023, 2, 28), None, dt.datetime(2024, 2, 29), None, None]


def test_parse_amount(spark):
    df = spark.createDataFrame([("9,99",), ("-9,99",), ("12.50",), ("1.234,50",), ("0,00",), (None,), ("abc",)],
                               "r string")
    got = [r[0] for r in df.select(parse_amount("r")).collect()]
    assert got == [Decimal("9.9900"), Decimal("-9.9900"), Decimal("12.5000"), None, Decimal("0.0000"), None, None]


def test_monthly_amount_books_a_twelfth_for_yearly_plans(spark):
    df = spark.createDataFrame(
        [(Decimal("120"), "annual"), (Decimal("9.99"), " Monthly "), (Decimal("5"), "weekly"),
         (None, "monthly"), (Decimal("12"), "annuel"), (Decimal("7"), None)],
        "a decimal(18,4), f string",
    )
    got = [r[0] for r in df.select(monthly_amount("a", "f")).collect()]
    assert got == [10.0, 9.99, 0.0, 0.0, 0.0, 0.0]


def test_half_even_rounding_on_integers(spark):
    df = spark.createDataFrame([(1, 32), (3, 32), (1, 8), (3, 8), (0, 5), (5, 0), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(percent_half_even("a", "b")).collect()]
    # 1/32 = 3.125 -> 3.12; 3/32 = 9.375 -> 9.38; 1/8 = 12.5 exactly; zero denominator gives null
    assert got == [3.12, 9.38, 12.5, 37.5, 0.0, None, 66.67]
    one = df.select(round_ratio_half_even(F.lit(1) * 1000, F.lit(16), 1)).first()[0]
    assert one == 62.5  # 62.5 has one decimal already


def test_mean_of_rounded_is_exact(spark):
    df = spark.createDataFrame([(3.12,), (9.38,), (None,)], "p double")
    assert df.agg(mean_of_rounded("p")).first()[0] == 6.25
    assert spark.createDataFrame([(None,)], "p double").agg(mean_of_rounded("p")).first()[0] is None


def test_days_between_rounds_down(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [(t(2023, 1, 1), t(2023, 2, 4, 12)), (t(2023, 1, 1, 12), t(2023, 1, 1)), (None, t(2023, 1, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(days_between("a", "b")).collect()] == [34, -1, None]


def test_month_index_counts_calendar_months(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2023, 12, 31))], "a date, o date")
    assert df.select(month_index("a", "o")).first()[0] == 1


def test_revenue_bands_are_right_closed(spark):
    vals = [-1, 0, 5, 5.01, 10, 20, 20.01, None]
    df = spark.createDataFrame([(Decimal(str(v)) if v is not None else None,) for v in vals], "r decimal(18,4)")
    got = [r[0] for r in df.select(revenue_band("r")).collect()]
    assert got == [None, None, "0-5€", "5-10€", "5-10€", "15-20€", ">20€", None]


def test_is_monthly_and_labels(spark):
    df = spark.createDataFrame([("Monthly",), ("bimonthly",), ("mensuel",), (None,)], "f string")
    assert [r[0] for r in df.select(is_monthly("f")).collect()] == [True, True, False, False]
    long_value = "x" * 30
    df2 = spark.createDataFrame([(long_value,)], "v string")
    assert df2.select(text_label("v")).first()[0] == "x" * 20
