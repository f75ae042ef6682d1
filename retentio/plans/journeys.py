"""Journey-model analyses: retention from each journey's start, segments and churn profiles.

Inputs are the journeys table and its subscriptions with the months they span
(``journey_spans``); the monthly ledger serves as well, each row being a span
of one month. Journey-level
facts (tenure, state at month 0) come from one partial aggregation per
journey; customer populations are joined on the customer key after
deduplication, so a customer with a huge history contributes one row per
month index, never one per ledger row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions import month_floor, percent_half_even
from retentio.operators.coverage import count_covering, disjoint_spans
from retentio.operators.profiles import share_profile
from retentio.operators.ranking import top_per_group

STATE_ATTRIBUTES = ["offer_name", "frequency", "psp", "payment_origin", "source", "medium", "campaign"]
SEGMENT_ATTRIBUTES = ("offer_name", "frequency", "psp", "payment_origin")
# Journeys lasting at most this many months after their start month are early churners.
EARLY_TENURE = 2
# Journeys lasting more than this many months are loyal.
LOYAL_TENURE = 12
# Values kept per attribute in segment retention.
TOP_SEGMENT_VALUES = 7


def _reach(spans: DataFrame) -> tuple[Column, Column]:
    """First and last month index of each row; a ledger row is a single month."""
    return (F.col("month_index"),) * 2 if "month_index" in spans.columns else (F.col("first_index"), F.col("last_index"))


def journey_states(spans: DataFrame) -> DataFrame:
    """One row per journey active in its start month: its tenure and its state at month 0.

    ``tenure`` is the journey's largest month index; the state is that of the
    subscription first in customer order (start, then id) among those active
    in month 0. Both come from one aggregation keyed by journey, so
    everything upstream is computed once; other subscriptions
    contribute a null state, which the minimum skips. The rows arrive
    partitioned by customer, so the aggregation needs no shuffle of its own.
    """
    keys = ["customer_id", "journey_no"]
    state = F.struct("start_ts", "subscription_id", "journey_id", *STATE_ATTRIBUTES)
    first, last = _reach(spans)
    agg = spans.groupBy(*keys).agg(
        F.max(last).alias("tenure"),
        F.min(F.when(first == 0, state)).alias("_s"),
    ).where(F.col("_s").isNotNull())
    return agg.select(
        "customer_id", "journey_no", F.col("_s.journey_id").alias("journey_id"),
        F.col("_s.subscription_id").alias("subscription_id"), "tenure",
        *[F.col(f"_s.{a}").alias(a) for a in STATE_ATTRIBUTES],
    )


def journey_initial_state(spans: DataFrame) -> DataFrame:
    """The month-0 state of each journey: offer, frequency, provider and origin used for segmenting."""
    return journey_states(spans).select(
        "customer_id", "journey_no", "journey_id", "subscription_id", *STATE_ATTRIBUTES
    )


def _active_spans(spans: DataFrame) -> DataFrame:
    """Spans of month indexes ``first, last`` in which a customer is active in any journey, none overlapping."""
    first, last = _reach(spans)
    span = F.struct(first.alias("first"), last.alias("last"))
    customers = spans.groupBy("customer_id").agg(F.collect_set(span).alias("spans"))
    return customers.select("customer_id", F.inline(disjoint_spans("spans")))


def journey_retention(spans: DataFrame) -> DataFrame:
    """Distinct customers at each month index over those at index 0, as a fraction.

    A customer with several journeys counts once per month index. Customers are
    counted by the ends of their active spans, never month by month. The
    month-0 base is read from the counted table with a window; that table has one
    row per month index, so the unpartitioned window is small.
    """
    known = F.col("customer_id").isNotNull()
    counts = count_covering(_active_spans(spans), [], "month_index", "customers", known)
    base = F.max(F.when(F.col("month_index") == 0, F.col("customers"))).over(Window.partitionBy())
    return (
        counts.withColumn("_base", base)
        .where(F.col("_base").isNotNull())
        .select("month_index", "customers", (F.col("customers") / F.col("_base")).alias("retention"))
        .orderBy("month_index")
    )


def journey_retention_by_segment(spans: DataFrame, k: int = TOP_SEGMENT_VALUES,
                                 attributes=SEGMENT_ATTRIBUTES, states: DataFrame | None = None) -> DataFrame:
    """Journey retention for the ``k`` commonest initial values of each attribute.

    A value's population is every customer with a journey starting with it,
    with all months that customer is active, so a customer can belong to
    several populations. Each month index seen for any kept value of an
    attribute gives a row for every kept value of it, with 0 where absent.
    The kept values (at most ``k`` per attribute) are broadcast. ``states``
    may pass :func:`journey_states` of the same spans when already computed.
    """
    states = journey_states(spans) if states is None else states
    pairs = F.explode(
        F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])
    )
    long = (
        states.select("customer_id", pairs.alias("_p"))
        .select("customer_id", "_p.attribute", "_p.value")
        .where(F.col("value").isNotNull())
    )
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("_journeys"))
    kept = top_per_group(counts, ["attribute"], [F.col("_journeys").desc(), F.col("value").asc()], k).select(
        "attribute", "value"
    )
    population = long.join(F.broadcast(kept), ["attribute", "value"]).select(
        "attribute", "value", "customer_id"
    ).distinct()
    active = population.join(_active_spans(spans), "customer_id")
    per_month = count_covering(active, ["attribute", "value"], "month_index", "customers")
    months = per_month.select("attribute", "month_index").distinct()
    grid = F.broadcast(kept).join(months, "attribute")
    base = per_month.where(F.col("month_index") == 0).select("attribute", "value", F.col("customers").alias("_base"))
    return (
        grid.join(per_month, ["attribute", "value", "month_index"], "left")
        .join(base, ["attribute", "value"], "left")
        .select(
            "attribute", "value", "month_index",
            F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
            (F.coalesce(F.col("customers"), F.lit(0)) / F.col("_base")).alias("retention"),
        )
        .orderBy("attribute", "value", "month_index")
    )


def journey_retention_wide(by_segment: DataFrame, attribute: str = "offer_name") -> DataFrame:
    """Segment retention of one attribute in wide form: a row per month index, a column per kept value.

    The kept values (at most a handful) are listed first so the pivot needs
    no extra pass to discover them.
    """
    rows = by_segment.where(F.col("attribute") == attribute)
    values = [r["value"] for r in rows.select("value").distinct().orderBy("value").collect()]
    return rows.groupBy("month_index").pivot("value", values).agg(F.first("retention")).orderBy("month_index")


def _early_groups(tenure_col: str = "tenure", early: int = EARLY_TENURE):
    return F.when(F.col(tenure_col) <= early, F.lit("churner")).otherwise(F.lit("retained"))


def keep_if_any(df: DataFrame, witness: DataFrame) -> DataFrame:
    """``df`` when ``witness`` has at least one row, else no rows (a semi-join on a one-row flag)."""
    k = "__witness"
    flag = witness.limit(1).select(F.lit(1).alias(k))
    return df.withColumn(k, F.lit(1)).join(F.broadcast(flag), k, "left_semi").drop(k)


CHURN_ATTRIBUTES = ("offer_name", "frequency", "payment_origin", "psp")


def early_churn_profile(states: DataFrame, attributes=CHURN_ATTRIBUTES, k: int = 10,
                        early: int = EARLY_TENURE) -> DataFrame:
    """Journeys of tenure at most ``early`` (churners) against longer ones (retained)."""
    units = states.withColumn("_group", _early_groups(early=early))
    return share_profile(units, "_group", ["churner", "retained"], attributes, "churner", k).select(
        "attribute", "value", "rank", "churner_pct", "retained_pct"
    )


def churn_at_month_profile(states: DataFrame, month: int = 2, attributes=CHURN_ATTRIBUTES,
                           k: int = 10) -> DataFrame:
    """Journeys ending exactly at ``month`` against longer ones; shorter journeys are in neither group.

    Empty when no journey ends at ``month``.
    """
    units = states.withColumn(
        "_group",
        F.when(F.col("tenure") == month, F.lit("churner")).when(F.col("tenure") > month, F.lit("retained")),
    )
    prof = share_profile(units, "_group", ["churner", "retained"], attributes, "churner", k)
    return keep_if_any(prof, units.where(F.col("_group") == "churner")).select(
        "attribute", "value", "rank", "churner_pct", "retained_pct"
    )


MONTHLY_PLAN_ATTRIBUTES = ("offer_name", "payment_origin", "psp", "source", "medium")
# Frequency a journey must start with, compared exactly, for the monthly-plan profile.
EXACT_MONTHLY = "monthly"


def monthly_plan_profile(states: DataFrame, k: int = 10) -> DataFrame:
    """Early-churn profile of journeys whose first subscription is exactly a ``monthly`` plan."""
    return early_churn_profile(
        states.where(F.col("frequency") == EXACT_MONTHLY), MONTHLY_PLAN_ATTRIBUTES, k
    )


CHURN_SPLITS = ("early", "month_2", "monthly_plan")


def churn_group_sizes(spans: DataFrame, early: int = EARLY_TENURE) -> DataFrame:
    """Journeys and distinct customers on each side of three churn splits; all six groups are present.

    ``early`` parts journeys of tenure up to ``early`` from longer ones, ``month_2``
    those that end exactly there from longer ones, and ``monthly_plan`` is
    ``early`` among journeys that start with a monthly plan in any case.
    """
    first = F.struct("start_ts", "subscription_id", "frequency")
    begin, end = _reach(spans)
    per_journey = spans.groupBy("customer_id", "journey_no").agg(
        F.max(end).alias("tenure"), F.min(F.when(begin == 0, first)).alias("_first")
    )
    group = _early_groups(early=early)
    groups = {
        "early": group,
        "month_2": F.when(F.col("tenure") >= early, F.when(F.col("tenure") == early, "churner").otherwise("retained")),
        "monthly_plan": F.when(F.lower("_first.frequency") == EXACT_MONTHLY, group),
    }
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("split"), groups[s].alias("churn_group")) for s in CHURN_SPLITS]))
    sizes = (
        per_journey.select("customer_id", sides.alias("_s"))
        .groupBy("_s.split", "_s.churn_group")
        .agg(F.count(F.lit(1)).alias("journeys"), F.count_distinct("customer_id").alias("customers"))
    )
    names = [(s, g) for s in CHURN_SPLITS for g in ("churner", "retained")]
    every = spans.sparkSession.createDataFrame(names, "split string, churn_group string")
    return every.join(sizes, ["split", "churn_group"], "left").na.fill(0, ["journeys", "customers"])


LOYALTY_ATTRIBUTES = ("offer_name", "frequency", "payment_origin", "psp", "source")
TENURE_GROUPS = ("early", "standard", "loyal")


def tenure_group(tenure_col: str = "tenure", early: int = EARLY_TENURE, loyal: int = LOYAL_TENURE):
    """``early`` up to 2 months, ``standard`` 3 to 12, ``loyal`` above 12."""
    t = F.col(tenure_col)
    return F.when(t <= early, F.lit("early")).when(t <= loyal, F.lit("standard")).otherwise(F.lit("loyal"))


def loyalty_profile(states: DataFrame, k: int = 15) -> DataFrame:
    """Three-tier profile of journeys, ranked by the loyal tier's share."""
    units = states.withColumn("_group", tenure_group())
    return share_profile(units, "_group", list(TENURE_GROUPS), LOYALTY_ATTRIBUTES, "loyal", k).select(
        "attribute", "value", "rank", "early_pct", "standard_pct", "loyal_pct"
    )


def tenure_group_sizes(states: DataFrame) -> DataFrame:
    """Journeys and distinct customers per tenure tier; all three tiers are present."""
    sizes = states.withColumn("tenure_group", tenure_group()).groupBy("tenure_group").agg(
        F.count(F.lit(1)).alias("journeys"), F.count_distinct("customer_id").alias("customers")
    )
    spark = states.sparkSession
    tiers = spark.createDataFrame([(g, i) for i, g in enumerate(TENURE_GROUPS)], "tenure_group string, _o int")
    return (
        tiers.join(sizes, "tenure_group", "left")
        .select(
            "tenure_group",
            F.coalesce(F.col("journeys"), F.lit(0)).cast("long").alias("journeys"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
            "_o",
        )
        .orderBy("_o")
        .drop("_o")
    )


# Attributes of a journey's first subscription that split the tenure distribution.
DISTRIBUTION_ATTRIBUTES = ("offer_name",)


def tenure_distribution(tenure: DataFrame, attributes=DISTRIBUTION_ATTRIBUTES) -> DataFrame:
    """Number of journeys per tenure in months, over all journeys and per initial attribute value.

    ``tenure`` is the journey table with one row per journey (``journey_tenure``).
    Rows with ``dimension = 'all'`` (and a null ``value``) count every journey;
    the other rows count journeys whose first subscription holds ``value``
    (a null value forms no group). ``share_pct`` is the share of the group's
    journeys with this tenure, ``surviving_pct`` the share lasting at least
    this long: the churn curve of journeys (null for an unknown tenure). Counting is one partial
    aggregation; the windows run over the small counted table.
    """
    groups = [F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value"))]
    groups += [F.struct(F.lit(a).alias("dimension"), F.col(a).cast("string").alias("value")) for a in attributes]
    counts = (
        tenure.select("tenure", F.explode(F.array(*groups)).alias("_g"))
        .select("_g.dimension", "_g.value", "tenure")
        .where((F.col("dimension") == "all") | F.col("value").isNotNull())
        .groupBy("dimension", "value", "tenure")
        .agg(F.count(F.lit(1)).alias("journeys"))
    )
    group = Window.partitionBy("dimension", "value")
    longer = group.orderBy(F.col("tenure").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counts.withColumn("_total", F.sum("journeys").over(group))
        .withColumn("_at_least", F.sum("journeys").over(longer))
        .select(
            "dimension", "value", "tenure", "journeys",
            percent_half_even("journeys", "_total", 2).alias("share_pct"),
            F.when(F.col("tenure").isNotNull(), percent_half_even("_at_least", "_total", 2)).alias("surviving_pct"),
        )
    )


def journey_cohort_revenue(ledger: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Booked revenue per journey cohort and month index, beside the customers it comes from.

    The cohort is the calendar month of the journey's start. Per cohort and
    month index: distinct customers and journeys with a ledger row, the
    summed monthly amount (euros before tax, unrounded) and that amount per
    customer. Customers and journeys are counted by the ends of their active spans, so
    no task holds a row per customer and month. ``spans`` may pass
    ``journey_spans`` of the ledger's journeys, which has fewer rows to count from.
    """
    spans = ledger if spans is None else spans
    cohort, keys = month_floor(F.col("journey_start_ts")).alias("cohort"), ["cohort", "month_index"]
    first, last = _reach(spans)
    span = F.struct(first.alias("first"), last.alias("last"))

    def active(count: str, *unit: str) -> DataFrame:
        found = spans.groupBy(cohort, *unit).agg(F.collect_set(span).alias("spans"))
        return count_covering(found.select("cohort", F.inline(disjoint_spans("spans"))), ["cohort"], "month_index", count)

    amounts = ledger.groupBy(cohort, "month_index").agg(F.sum("monthly_amount").alias("booked_revenue"))
    counts = active("customers", "customer_id").join(active("journeys", "customer_id", "journey_no"), keys)
    return counts.join(amounts, keys).withColumn("revenue_per_customer", F.col("booked_revenue") / F.col("customers"))


def journey_revenue_retention(cohort_revenue: DataFrame) -> DataFrame:
    """Booked revenue at each month index over the cohort's month-0 revenue (net revenue retention).

    Input is ``journey_cohort_revenue``. The ratio is an unrounded fraction,
    null when the cohort books no positive revenue at month 0. The window
    runs per cohort over the small cohort table.
    """
    initial = F.max(F.when(F.col("month_index") == 0, F.col("booked_revenue"))).over(Window.partitionBy("cohort"))
    return cohort_revenue.withColumn("initial_revenue", initial).select(
        "cohort", "month_index", "customers", "booked_revenue", "initial_revenue",
        F.when(F.col("initial_revenue") > 0, F.col("booked_revenue") / F.col("initial_revenue")).alias(
            "revenue_retention"
        ),
    )
