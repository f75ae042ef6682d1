"""One entry point per analysis: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the export as Parquet tables
(``payments``, ``payment_reexports``, ``coupons``). Jobs that also write
tables put them in a fresh folder under the session's output location
(see :mod:`retentio.sources.storage`) and return the result table.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import cleaning, collapse, journeys as journey_ops, overlaps, repair
from retentio.operators.ordered import rows_per_key
from retentio.operators.ledger import journey_ledger as build_journey_ledger, journey_spans, subscription_ledger
from retentio.operators.sampling import sample_customers as sample_customer_lines
from retentio.plans import (
    churn_drivers as drivers, churn_scores, cohorts, coupons, dashboard, forecast, journeys, movements, quality, quarantine, refunds, reports,
    revenue, upgrades, winback,
)
from retentio.plans.subscriptions import (
    deduped_subscriptions,
    part_repaired_subscriptions,
    repaired_subscriptions,
    text_dated_subscriptions,
)
from retentio.sources.files import read_coupons_csv, read_transactions_csv, write_csv
from retentio.sources.storage import cut_lineage, materialise, new_run_dir
from retentio.sources.tables import load_coupons, load_payments, load_reexports


# -- inputs ------------------------------------------------------------------

def _payments(spark, data_dir):
    return load_payments(spark, data_dir)


def _months(spark, data_dir):
    return cohorts.customer_months(cleaning.clean_payment_lines(_payments(spark, data_dir)))


def _cells(spark, data_dir):
    return cohorts.cohort_retention_of_lines(cleaning.clean_payment_lines(_payments(spark, data_dir)))


def _segment_cells(spark, data_dir):
    return cohorts.segment_retention(_months(spark, data_dir))


def _bound(payments):
    # Subscriptions per customer never exceed payment lines per customer.
    return rows_per_key(payments, "customer_id")


def _journeys(spark, data_dir):
    payments = _payments(spark, data_dir)
    return journey_ops.journeys_by_frequency(repaired_subscriptions(payments), key_bound=_bound(payments))


def _ledger(spark, data_dir):
    return build_journey_ledger(_journeys(spark, data_dir))


def _spans(spark, data_dir):
    return journey_spans(_journeys(spark, data_dir))


def _states(spark, data_dir):
    return journeys.journey_states(_spans(spark, data_dir))


def _shared(df: DataFrame) -> DataFrame:
    """Materialise an intermediate that a job reads more than once (see ``cut_lineage``)."""
    return cut_lineage(df)


def _write_parquet_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# -- line cleaning -------------------------------------------------------------

def current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply re-deliveries to the export and write the current payments table."""
    cur = cleaning.current_payments(_payments(spark, data_dir), load_reexports(spark, data_dir))
    return _write_parquet_and_reload(cur, new_run_dir(spark, "current_payments"))


def dedupe_payment_lines(spark, data_dir):
    """Payment lines without exported copies."""
    return cleaning.dedupe_payment_lines(_payments(spark, data_dir))


def payment_lines_with_coupons(spark, data_dir):
    """Payment lines with the details of their coupon."""
    return cleaning.join_coupons(_payments(spark, data_dir), load_coupons(spark, data_dir))


def csv_intake(spark, payments_csv: str, coupons_csv: str, cells_path: str, encoding: str = "utf-8",
               order_column: str | None = "line_no"):
    """Payment lines of a CSV export with their coupons; writes the cohort cells of the export to ``cells_path``."""
    lines = read_transactions_csv(spark, payments_csv, encoding, order_column)
    cells = cohorts.cohort_retention_of_lines(cleaning.clean_payment_lines(lines))
    cells.write.parquet(cells_path)
    return cleaning.join_coupons(lines, read_coupons_csv(spark, coupons_csv, encoding))


def csv_export_subscriptions(spark, payments_csv: str, encoding: str = "utf-8", line_breaks: bool | None = None) -> DataFrame:
    """Subscriptions of a CSV export without line numbers, in any number of files; ``first_position`` is the first line of each."""
    lines = read_transactions_csv(spark, payments_csv, encoding, line_breaks=line_breaks)
    return collapse.collapse_subscriptions(lines).withColumnRenamed("first_line_no", "first_position")


def clean_payment_lines(spark, data_dir):
    """Lines with a customer and both part dates, for the cohort model."""
    return cleaning.clean_payment_lines(_payments(spark, data_dir))


def typed_payments(spark, data_dir):
    """Check the export's declared types and write it as a typed table with parsed dates and amounts."""
    typed = cleaning.typed_payments(_payments(spark, data_dir))
    return _write_parquet_and_reload(typed, new_run_dir(spark, "typed_payments"))


def sample_customers(spark, data_dir, fraction: float = 0.2, seed: int = 42):
    """Every line of a repeatable fifth of the customers, written as a new CSV export."""
    sample = sample_customer_lines(_payments(spark, data_dir), fraction, seed)
    write_csv(sample, new_run_dir(spark, "sample_customers"))
    return sample


# -- subscriptions -------------------------------------------------------------

def collapse_subscriptions(spark, data_dir):
    """One row per subscription, first known values in export order."""
    return collapse.collapse_subscriptions(_payments(spark, data_dir))


def collapse_subscriptions_min_max(spark, data_dir):
    """One row per subscription with its earliest order and latest expiry."""
    return collapse.collapse_subscriptions_min_max(_payments(spark, data_dir))


def repair_subscription_dates(spark, data_dir):
    """Subscriptions with repaired dates, written as a table."""
    subs = repaired_subscriptions(_payments(spark, data_dir))
    return _write_parquet_and_reload(subs, new_run_dir(spark, "repaired_subscriptions"))


def repair_audit(spark, data_dir):
    """Subscriptions per repair method, and those dropped."""
    return repair.repair_audit(deduped_subscriptions(_payments(spark, data_dir)))


def impute_monthly_dates(spark, data_dir):
    """Earliest/latest dates with 30-day imputation for monthly plans."""
    return repair.impute_monthly_dates(collapse.collapse_subscriptions_min_max(_payments(spark, data_dir)))


# -- cohort model --------------------------------------------------------------

def customer_months(spark, data_dir):
    """One row per customer and calendar month covered by a cleaned line, with cohort, month index and attributes."""
    return _months(spark, data_dir)


def cohort_retention(spark, data_dir):
    """Month-0 customers, active customers and retention percent per monthly cohort and month index."""
    return _cells(spark, data_dir)


def segment_retention(spark, data_dir):
    """Cohort retention cells per value of each segment dimension (cohort-value pairs of at least 10 customers)."""
    return _segment_cells(spark, data_dir)


def cohort_retention_by_origin(spark, data_dir):
    """Cohort retention cells per payment origin."""
    return cohorts.origin_retention(_months(spark, data_dir))


def best_segments(spark, data_dir):
    """Per segment dimension and milestone month, the value with the highest mean retention over cohorts."""
    return cohorts.best_segments(_segment_cells(spark, data_dir))


def retention_trend(spark, data_dir):
    """Mean retention per month index over cohorts of at least 50 customers, with summed counts."""
    return cohorts.retention_trend(_cells(spark, data_dir))


def average_retention(spark, data_dir):
    """Mean retention per month index over all cohorts."""
    return cohorts.average_retention(_cells(spark, data_dir))


def cohort_summary(spark, data_dir):
    """One row per cohort: size, retention at the milestone months and months observed."""
    return cohorts.cohort_summary(_cells(spark, data_dir))


def segment_summary(spark, data_dir):
    """Mean retention at the milestones per segment value of at least 50 month-0 customers, ranked by month 24."""
    return cohorts.segment_summary(_segment_cells(spark, data_dir))


def segment_leaderboard(spark, data_dir):
    """The five best values of each segment dimension from the segment summary."""
    return cohorts.segment_leaderboard(cohorts.segment_summary(_segment_cells(spark, data_dir)))


def revenue_quartile_retention(spark, data_dir):
    """Month-12 over month-0 customers and mean revenue per revenue quartile of customer months."""
    return cohorts.revenue_quartile_retention(_shared(_months(spark, data_dir)))


def retention_headline(spark, data_dir):
    """One-row headline: customers, cohorts, dimensions with results, month range and mean retention at 1, 12 and 24."""
    months = _shared(_months(spark, data_dir))
    return cohorts.retention_headline(months, cohorts.cohort_retention(months), cohorts.segment_retention(months))


def revenue_describe(spark, data_dir):
    """Count, mean, deviation, exact quartiles and range of revenue over customer months."""
    return cohorts.revenue_describe(_months(spark, data_dir))


def approx_revenue_describe(spark, data_dir):
    """Revenue statistics over customer months with approximate quantiles, for very large exports."""
    return cohorts.revenue_describe(_months(spark, data_dir), approx=True)


def dataset_summary(spark, data_dir):
    """Lines, customers, order month range and cohorts of the cleaned export."""
    return cohorts.dataset_summary(cleaning.clean_payment_lines(_payments(spark, data_dir)))


def cohort_report(spark, data_dir):
    """Whole cohort job; writes every cohort table and returns the cells."""
    return reports.cohort_report(_payments(spark, data_dir), new_run_dir(spark, "cohort_report"))


def report_reload(spark, data_dir):
    """Write the cohort report, load it back as the dashboard does, and count each table."""
    out = new_run_dir(spark, "cohort_report")
    reports.cohort_report(_payments(spark, data_dir), out)
    return reports.report_table_counts(reports.load_cohort_report(spark, out))


def report_restatement(spark, data_dir):
    """Publish the cohort report before and after re-deliveries and list every cohort figure that changed."""
    payments = _payments(spark, data_dir)
    corrected = _shared(cleaning.current_payments(payments, load_reexports(spark, data_dir)))
    return reports.report_restatement(payments, corrected, new_run_dir(spark, "report_restatement"))


def retention_forecast(spark, data_dir, cutoff: str = "2024-01-01"):
    """Expected active customers of each cohort in the twelve months from ``cutoff`` on, beside the actual ones."""
    return forecast.retention_forecast(_payments(spark, data_dir), cutoff)


# -- dashboard -----------------------------------------------------------------

def dashboard_cohort_tables(spark, data_dir, choice: str | None = None):
    """Summary table of the cohort page for every entry of its list; writes the curve of each entry."""
    cells = _shared(_cells(spark, data_dir))
    dashboard.choice_curves(cells).write.parquet(new_run_dir(spark, "cohort_choice_curves"))
    return dashboard.cohort_choices(cohorts.cohort_summary(cells), choice)


def retention_curve(spark, data_dir):
    """Dashboard curve: mean retention over the cohorts present for months 0 to 25."""
    return dashboard.retention_curve(_cells(spark, data_dir))


def cohort_curve(spark, data_dir):
    """Dashboard curve of every cohort's own retention for months 0 to 25."""
    return dashboard.cohort_curve(_shared(_cells(spark, data_dir)))


def pooled_segment_curve(spark, data_dir):
    """Pooled retention of the three largest values of each segment dimension, months 0 to 25."""
    return dashboard.pooled_segment_curve(_shared(_segment_cells(spark, data_dir)))


def pooled_segment_curve_until(spark, data_dir, cutoff: str = dashboard.DEFAULT_CUTOFF):
    """Pooled segment curve over cohorts up to ``cutoff`` (the dashboard's early-cohort view)."""
    return dashboard.pooled_segment_curve(_shared(_segment_cells(spark, data_dir)), up_to=cutoff)


def segment_curve_chart(spark, data_dir):
    """Pooled segment curve keeping the values the chart can draw (at least three points)."""
    return dashboard.segment_curve_chart(_shared(_segment_cells(spark, data_dir)))


def origin_curve_chart(spark, data_dir):
    """Pooled retention curve of each payment origin over all cohorts, months 0 to 25."""
    return dashboard.origin_curve(_shared(cohorts.origin_retention(_months(spark, data_dir))))


def weighted_segment_curve(spark, data_dir):
    """Cohort-size weighted retention per segment value for months 0 to 25."""
    return dashboard.weighted_segment_curve(_shared(_segment_cells(spark, data_dir)))


def segment_comparison(spark, data_dir):
    """Segment values of at least 20 month-0 customers compared at months 1, 12, 18 and 24."""
    return dashboard.segment_comparison(_segment_cells(spark, data_dir))


def portfolio_kpis(spark, data_dir):
    """Dashboard headline: number of cohorts, customers and mean retention at months 1 and 24."""
    return dashboard.portfolio_kpis(cohorts.cohort_summary(_cells(spark, data_dir)))


def cohort_table(spark, data_dir):
    """Dashboard table of the ten earliest cohorts with size and milestone retention."""
    return dashboard.cohort_table(cohorts.cohort_summary(_cells(spark, data_dir)))


def large_cohort_table(spark, data_dir):
    """The 15 earliest cohorts of at least 50 customers with every milestone."""
    return dashboard.large_cohort_table(cohorts.cohort_summary(_cells(spark, data_dir)))


# -- journeys ------------------------------------------------------------------

def subscription_gaps(spark, data_dir):
    """Per repaired subscription, the customer's previous expiry and the whole days since it."""
    payments = _payments(spark, data_dir)
    gaps = journey_ops.subscription_gaps(repaired_subscriptions(payments), key_bound=_bound(payments))
    return gaps.select("subscription_id", "customer_id", "start_ts", "end_ts", "prev_end_ts", "gap_days")


def journeys_by_frequency(spark, data_dir):
    """Repaired subscriptions split into journeys: a gap of 35 days (monthly) or 90 days (other plans) starts one."""
    return _journeys(spark, data_dir).select(*journey_ops.JOURNEY_COLUMNS)


def journeys_fixed_gap(spark, data_dir):
    """Journeys of text-dated subscriptions with a fixed 90-day gap, without date repair."""
    payments = _payments(spark, data_dir)
    js = journey_ops.journeys_fixed_gap(deduped_subscriptions(payments), key_bound=_bound(payments))
    return js.select("subscription_id", "customer_id", "start_ts", "end_ts", "gap_days", "is_new_journey",
                     "journey_no")


def journey_tenure(spark, data_dir):
    """One row per journey: start, tenure in months and first-subscription attributes, without monthly expansion."""
    return journey_ops.journey_tenure(_journeys(spark, data_dir))


def early_churn_scores(spark, data_dir, cutoff: str = "2024-01-01"):
    """Chance of each recent journey to end within its first months, learned from earlier journeys."""
    starts = churn_scores.journeys_at_start(_journeys(spark, data_dir), _payments(spark, data_dir))
    return churn_scores.early_churn_scores(_shared(starts), cutoff)


def churn_drivers(spark, data_dir):
    """Odds of early churn per value of each journey trait, with all other traits held equal."""
    tenures = journey_ops.journey_tenure(_journeys(spark, data_dir))
    return drivers.churn_drivers(materialise(tenures.select("journey_start_ts", "tenure", *drivers.DRIVERS)))


def journey_tenure_distribution(spark, data_dir):
    """Journeys per tenure month, overall and per initial offer, with the surviving share."""
    return journeys.tenure_distribution(journey_ops.journey_tenure(_journeys(spark, data_dir)))


def journey_returns(spark, data_dir):
    """Days from the end of the previous journey's first subscription to each later journey's start."""
    return journey_ops.journey_returns(_journeys(spark, data_dir))


def customer_journey_counts(spark, data_dir):
    """Journeys and subscriptions per customer."""
    return journey_ops.customer_journey_counts(_journeys(spark, data_dir))


def journey_ledger(spark, data_dir):
    """One row per repaired subscription and calendar month it touches, indexed from its journey start."""
    return _ledger(spark, data_dir)


def journey_cohort_revenue(spark, data_dir):
    """Booked monthly revenue per journey cohort and month index, from the repaired ledger."""
    js = _shared(_journeys(spark, data_dir))
    return journeys.journey_cohort_revenue(build_journey_ledger(js), journey_spans(js))


def journey_revenue_retention(spark, data_dir):
    """Share of each journey cohort's month-0 booked revenue still booked at each month index."""
    return journeys.journey_revenue_retention(journey_cohort_revenue(spark, data_dir))


def journey_initial_state(spark, data_dir):
    """The month-0 state of each journey: offer, frequency, provider and origin of its first subscription."""
    return journeys.journey_initial_state(_spans(spark, data_dir))


def subscription_ledger_export(spark, data_dir):
    """Ledger of month starts without date repair, written as CSV with a byte-order mark."""
    payments = _payments(spark, data_dir)
    lines = cleaning.join_coupons(cleaning.dedupe_subscription_lines(payments), load_coupons(spark, data_dir))
    js = journey_ops.journeys_fixed_gap(collapse.collapse_subscriptions(lines), key_bound=_bound(payments))
    ledger = subscription_ledger(materialise(js))
    write_csv(ledger, new_run_dir(spark, "subscription_ledger"))
    return ledger


def journey_retention(spark, data_dir):
    """Share of customers still active at each month index after their journey start."""
    return journeys.journey_retention(_spans(spark, data_dir))


def journey_retention_by_segment(spark, data_dir):
    """Journey retention for the seven commonest initial values of offer, frequency, provider and origin."""
    return journeys.journey_retention_by_segment(journey_spans(_shared(_journeys(spark, data_dir))))


def journey_retention_wide(spark, data_dir):
    """Journey retention by offer in wide form: a row per month index, a column per kept offer."""
    by_segment = _shared(journey_retention_by_segment(spark, data_dir))
    return journeys.journey_retention_wide(by_segment)


def segment_retention_top5(spark, data_dir):
    """Journey retention by segment (top 5), subscriptions repaired from parts without dedupe."""
    payments = _payments(spark, data_dir)
    subs = part_repaired_subscriptions(collapse.collapse_subscriptions(payments))
    spans = journey_spans(_shared(journey_ops.journeys_by_frequency(subs, key_bound=_bound(payments))))
    return journeys.journey_retention_by_segment(spans, k=5)


def early_churn_profile(spark, data_dir):
    """Journeys of at most two months against longer ones, by offer, frequency, origin and provider."""
    return journeys.early_churn_profile(_states(spark, data_dir))


def churn_at_month_profile(spark, data_dir):
    """Journeys ending exactly at month index 2 against longer ones."""
    return journeys.churn_at_month_profile(_shared(_states(spark, data_dir)))


def monthly_plan_profile(spark, data_dir):
    """Early-churn profile of journeys whose first subscription is exactly a monthly plan."""
    return journeys.monthly_plan_profile(_states(spark, data_dir))


def loyalty_profile(spark, data_dir):
    """Early, standard and loyal journeys profiled by offer, frequency, origin, provider and source."""
    return journeys.loyalty_profile(_states(spark, data_dir))


def tenure_group_sizes(spark, data_dir):
    """Journeys and distinct customers in each tenure group."""
    return journeys.tenure_group_sizes(_states(spark, data_dir))


def journey_report(spark, data_dir):
    """Whole journey job: writes retention, segments, loyalty profile and group sizes; returns retention."""
    return reports.journey_report(_payments(spark, data_dir), load_coupons(spark, data_dir),
                                  new_run_dir(spark, "journey_report"))


def early_churn_report(spark, data_dir):
    """Repair-aware churn job: early-churn profile, repair audit and the ledger tagged with its repair method."""
    return reports.early_churn_report(_payments(spark, data_dir), new_run_dir(spark, "early_churn_report"))


SHORT_ATTRIBUTES = ("offer_name", "frequency", "payment_origin", "psp", "source", "medium", "campaign")
IMPUTED_END_ATTRIBUTES = ("offer_name", "frequency", "payment_origin", "psp", "source")


def short_subscription_report(spark, data_dir):
    """Churn profile on text dates only, no repair, seven attributes."""
    payments = _payments(spark, data_dir)
    subs = text_dated_subscriptions(deduped_subscriptions(payments))
    spans = journey_spans(journey_ops.journeys_by_frequency(subs, key_bound=_bound(payments)))
    return journeys.early_churn_profile(journeys.journey_states(spans), SHORT_ATTRIBUTES)


def imputed_end_churn_report(spark, data_dir):
    """Churn profile on text dates with only missing monthly expiries imputed, five attributes."""
    payments = _payments(spark, data_dir)
    subs = text_dated_subscriptions(deduped_subscriptions(payments), impute_end=True)
    spans = journey_spans(journey_ops.journeys_by_frequency(subs, key_bound=_bound(payments)))
    return journeys.early_churn_profile(journeys.journey_states(spans), IMPUTED_END_ATTRIBUTES)


def winback_at_month(spark, data_dir):
    """Customers whose journey ended at month index 2 and who started another, with the day gaps."""
    return winback.winback_at_month(_shared(_journeys(spark, data_dir)))


def winback_early_churners(spark, data_dir):
    """Early churners with more than one journey, with the day gaps between journeys."""
    return winback.winback_early_churners(_shared(_journeys(spark, data_dir)))


def revenue_upgrades(spark, data_dir):
    """Revenue upgrades, written as CSV with a byte-order mark."""
    ups = cut_lineage(upgrades.revenue_upgrades(_payments(spark, data_dir)))
    write_csv(ups, new_run_dir(spark, "revenue_upgrades"))
    return ups


# -- finance -------------------------------------------------------------------

def revenue_recognition(spark, data_dir):
    """Money taken in, earned and still owed as service per month; writes the lines left out, with the reason."""
    booked = materialise(revenue.booked_lines(cleaning.current_payments(_payments(spark, data_dir), load_reexports(spark, data_dir))))
    booked.where("left_out is not null").write.parquet(new_run_dir(spark, "revenue_lines_left_out"))
    return revenue.revenue_recognition(booked)


def refunded_payments(spark, data_dir):
    """Refunded payment lines; writes the revenue upgrades that no refund touches."""
    payments = _payments(spark, data_dir)
    refunded = materialise(refunds.refunded_payments(payments, load_reexports(spark, data_dir)))
    lasting = refunds.upgrades_without_refunds(upgrades.revenue_upgrades(payments), refunded)
    lasting.write.parquet(new_run_dir(spark, "upgrades_without_refunds"))
    return refunded


# -- data quality ----------------------------------------------------------------

def export_quarantine(spark, data_dir):
    """Set unusable payment lines aside with every finding and publish the accepted ones."""
    return quarantine.export_quarantine(_payments(spark, data_dir), new_run_dir(spark, "export_quarantine"))


def churn_group_sizes(spark, data_dir):
    """Journeys and customers on each side of the early, month-2 and monthly-plan churn splits."""
    return journeys.churn_group_sizes(_spans(spark, data_dir))


def imputation_audit(spark, data_dir):
    """How many dates of monthly plans were imputed, and how many subscriptions still lack one."""
    return repair.imputation_audit(collapse.collapse_subscriptions_min_max(_payments(spark, data_dir)))


def subscriber_movements(spark, data_dir):
    """Subscribers and monthly revenue won, won back, raised, lowered and lost in each calendar month."""
    return movements.subscriber_movements(_ledger(spark, data_dir))


def coupon_loyalty_report(spark, data_dir):
    """Journeys won by each coupon: how many churned early or stayed, and how many used it outside its validity."""
    return coupons.coupon_loyalty(_journeys(spark, data_dir), load_coupons(spark, data_dir))


def overlapping_subscriptions(spark, data_dir):
    """Customers who pay for several subscriptions at once, with the days paid twice."""
    return overlaps.overlapping_subscriptions(repaired_subscriptions(_payments(spark, data_dir)))


def invalid_date_profile(spark, data_dir):
    """Lines of monthly subscriptions with an unparseable date profiled against the other lines."""
    return quality.invalid_date_profile(_payments(spark, data_dir))


def invalid_date_values(spark, data_dir):
    """The twenty commonest raw order and expiry texts on lines of monthly subscriptions with an invalid date."""
    return quality.invalid_date_values(_payments(spark, data_dir))


def invalid_date_report(spark, data_dir):
    """Counts of monthly subscriptions with an unparseable order or expiry date."""
    return reports.invalid_date_report(_payments(spark, data_dir), new_run_dir(spark, "invalid_date_report"))
