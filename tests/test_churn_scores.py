"""Early-churn scores: what they learn from, what they must not see, and how well they rank."""

import datetime as dt

from pyspark.sql import functions as F

from retentio import jobs
from retentio.plans.churn_scores import ATTRIBUTES, early_churn_scores, first_order_lines, journeys_at_start
from retentio.sources.schemas import PAYMENTS_SCHEMA

STARTS = "customer_id bigint, journey_no bigint, journey_start_ts timestamp_ntz, tenure int, returning string, " + ", ".join(f"{a} string" for a in ATTRIBUTES)


def _start(customer, day, tenure, frequency):
    return (customer, 1, dt.datetime.fromisoformat(day), tenure, "false", frequency, *[None] * (len(ATTRIBUTES) - 1))


def test_learns_from_settled_journeys_only(spark):
    past = [_start(i, "2023-05-01", 1 if i % 10 else 9, "weekly") for i in range(40)]
    past += [_start(i, "2023-05-01", 9 if i % 10 else 1, "annual") for i in range(40, 80)]
    # Started too shortly before the cutoff: these would turn the result round.
    past += [_start(i, "2023-11-01", 9, "weekly") for i in range(100, 500)]
    recent = [_start(900, "2024-01-01", 1, "weekly"), _start(901, "2024-01-02", 3, "annual"), _start(902, "2024-02-01", None, None),
              _start(903, "2024-03-31", 2, "never seen"), _start(904, "2024-04-01", 0, "weekly"), _start(905, "2024-06-01", 0, "weekly")]
    found = {r.customer_id: r for r in early_churn_scores(spark.createDataFrame(past + recent, STARTS)).collect()}
    assert {i: r.churned for i, r in found.items()} == {900: True, 901: False, 902: None, 903: True, 904: None, 905: None}
    score = {i: r.churn_probability for i, r in found.items()}
    assert score[900] > 0.8 and score[901] < 0.2 and all(0 <= s <= 1 for s in score.values())
    one_sided = early_churn_scores(spark.createDataFrame(past[100:] + recent, STARTS)).collect()
    assert {r.churn_probability for r in one_sided} == {0.5}
    assert early_churn_scores(spark.createDataFrame([], STARTS)).count() == 0


def test_later_payment_lines_are_not_seen(spark):
    def line(no, day, **values):
        row = dict.fromkeys(PAYMENTS_SCHEMA.names) | {"line_no": no, "customer_id": 1, "subscription_id": 7, "start_raw": day} | values
        return tuple(row[name] for name in PAYMENTS_SCHEMA.names)

    lines = spark.createDataFrame([line(1, "2024-02-05", psp="wallet", source="x"), line(2, "2024-01-05", psp=" Transfer "), line(3, None, psp="card")], PAYMENTS_SCHEMA)
    (first,) = first_order_lines(lines).collect()
    assert (first.line.line_no, first.line.psp, first.line.source) == (2, "transfer", None)
    journey = "customer_id bigint, journey_no bigint, journey_id string, journey_start_ts timestamp_ntz, end_ts timestamp_ntz, is_new_journey boolean, subscription_id bigint"
    day = dt.datetime(2024, 1, 4)
    journeys = spark.createDataFrame([(1, 1, "1_1", day, dt.datetime(2024, 3, 1), True, 7), (1, 2, "1_2", dt.datetime(2024, 9, 1), None, True, 7)], journey)
    assert {(r.journey_no, r.tenure, r.returning, r.psp) for r in journeys_at_start(journeys, lines).collect()} == {(1, 2, "false", None), (2, None, "true", "transfer")}


def test_scores_rank_and_match_the_churned_share(spark, data_root):
    rows = jobs.early_churn_scores(spark, f"{data_root}/sf0.01").where(F.col("churned").isNotNull()).toPandas()
    ranks, churned = rows.churn_probability.rank(), rows.churned.astype(bool)
    n, left = len(rows), int(churned.sum())
    better = (ranks[churned].sum() - left * (left + 1) / 2) / (left * (n - left))
    assert n > 1000 and better > 0.6 and abs(rows.churn_probability.mean() - churned.mean()) < 0.1
