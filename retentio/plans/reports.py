"""Whole jobs that compute several tables once and write them as a report.

Intermediate tables that feed several outputs are materialised on the
shared checkpoint folder (:func:`retentio.sources.storage.cut_lineage`)
so they are computed once and survive the loss of an executor. The tables
of a report are published together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators.cleaning import clean_payment_lines, dedupe_subscription_lines, join_coupons
from retentio.operators.collapse import collapse_subscriptions
from retentio.operators.journeys import journeys_by_frequency
from retentio.operators.ledger import journey_ledger, journey_spans
from retentio.operators.ordered import rows_per_key
from retentio.operators.repair import repair_audit, repair_subscription_dates
from retentio.plans import cohorts, journeys, quality
from retentio.sources.files import read_report, write_report
from retentio.sources.storage import cut_lineage, materialise

# Rows of the customer-month detail written with the cohort report.
DETAIL_ROWS = 10_000

COHORT_REQUIRED = ("cohort_retention", "cohort_summary")
COHORT_OPTIONAL = ("segment_retention", "segment_summary", "segment_leaderboard")


def cohort_report(payments: DataFrame, out_dir: str) -> DataFrame:
    """Clean, expand and aggregate the export, write every cohort table, return the cohort cells.

    Written tables: the first 10,000 customer months (by customer, then
    month), cohort cells, cohort summary, average retention, segment cells,
    segment summary and leaderboard.
    """
    months = cut_lineage(cohorts.customer_months(clean_payment_lines(payments)))
    cells = cut_lineage(cohorts.cohort_retention(months))
    seg = cut_lineage(cohorts.segment_retention(months))
    seg_summary = cohorts.segment_summary(seg)
    write_report(
        {
            "customer_months": months.orderBy("customer_id", "month").limit(DETAIL_ROWS),
            "cohort_retention": cells,
            "cohort_summary": cohorts.cohort_summary(cells),
            "average_retention": cohorts.average_retention(cells),
            "segment_retention": seg,
            "segment_summary": seg_summary,
            "segment_leaderboard": cohorts.segment_leaderboard(seg_summary),
        },
        out_dir,
    )
    return cells


def load_cohort_report(spark, out_dir: str) -> dict:
    """Read a written cohort report: cells and summary are required, segment tables optional."""
    return read_report(spark, out_dir, COHORT_REQUIRED, COHORT_OPTIONAL)


def restated_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cohort cells whose counts differ between two editions, or that only one of them has, with both sides' figures."""
    figures = {"initial": "initial_customers", "active": "active_customers", "pct": "retention_pct"}
    side = lambda cells, prefix: cells.select("cohort", "month_index", *(F.col(c).alias(f"{prefix}_{short}") for short, c in figures.items()))
    both = side(old, "old").join(side(new, "new"), ["cohort", "month_index"], "full")
    same = F.col("old_initial").eqNullSafe(F.col("new_initial")) & F.col("old_active").eqNullSafe(F.col("new_active"))
    return both.where(~same).select("cohort", "month_index", *(f"{prefix}_{short}" for short in figures for prefix in ("old", "new")))


def report_restatement(payments: DataFrame, corrected: DataFrame, out_dir: str) -> DataFrame:
    """Publish the cohort report of an export, then that of its corrected lines in its place; returns the cells that changed."""
    spark = payments.sparkSession
    editions = []
    for lines in (payments, corrected):
        cohort_report(lines, out_dir)
        editions.append(load_cohort_report(spark, out_dir)["cohort_retention"])
    return restated_cells(*editions)


def report_table_counts(tables: dict) -> DataFrame:
    """One row per loaded table with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def journey_report(payments: DataFrame, coupons: DataFrame, out_dir: str) -> DataFrame:
    """Coupons, dedupe, collapse, date repair, journeys and ledger; writes retention, segments and loyalty.

    Returns journey retention, read from the written table. The journeys are stored once.
    """
    lines = join_coupons(dedupe_subscription_lines(payments), coupons)
    subs = repair_subscription_dates(collapse_subscriptions(lines))
    js = journeys_by_frequency(subs, key_bound=rows_per_key(payments, "customer_id"))
    spans = journey_spans(cut_lineage(js))
    states = cut_lineage(journeys.journey_states(spans))
    written = write_report(
        {
            "journey_retention": journeys.journey_retention(spans),
            "journey_retention_by_segment": journeys.journey_retention_by_segment(spans, states=states),
            "loyalty_profile": journeys.loyalty_profile(states),
            "tenure_group_sizes": journeys.tenure_group_sizes(states),
        },
        out_dir,
    )
    return payments.sparkSession.read.parquet(written["journey_retention"]).orderBy("month_index")


def early_churn_report(payments: DataFrame, out_dir: str) -> DataFrame:
    """Early-churn profile of repaired journeys; writes the repair audit and the ledger with repair methods."""
    collapsed = materialise(collapse_subscriptions(dedupe_subscription_lines(payments)))
    js = cut_lineage(journeys_by_frequency(repair_subscription_dates(collapsed), key_bound=rows_per_key(payments, "customer_id")))
    write_report({"repair_audit": repair_audit(collapsed), "journey_ledger": journey_ledger(js)}, out_dir)
    return journeys.early_churn_profile(journeys.journey_states(journey_spans(js)))


def invalid_date_report(payments: DataFrame, out_dir: str) -> DataFrame:
    """Counts of invalid monthly subscriptions; writes their profile and commonest bad texts."""
    write_report(
        {
            "invalid_date_profile": quality.invalid_date_profile(payments),
            "invalid_date_values": quality.invalid_date_values(payments),
        },
        out_dir,
    )
    return quality.invalid_date_summary(payments)
