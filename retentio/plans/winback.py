"""Win-back: do customers whose journey ended early start another one, and after how long?

"Came back" means the customer has more than one journey, even when the
short journey was their last. Gap statistics cover every later journey of
those customers and are measured from the end of the previous journey's
*first* subscription, so they tend to overstate the pause.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import percent_half_even
from retentio.operators.joins import one_row_join
from retentio.operators.journeys import customer_journey_counts, journey_returns, journey_tenure
from retentio.operators.ledger import journey_spans
from retentio.operators.stats import describe

WINBACK_COLUMNS = [
    "churners", "came_back", "came_back_pct", "gap_count", "gap_mean", "gap_stddev", "gap_min",
    "gap_q25", "gap_median", "gap_q75", "gap_max",
]


def _winback(churning: DataFrame, journeys: DataFrame) -> DataFrame:
    churners = churning.select("customer_id").distinct()
    counts = customer_journey_counts(journeys).select("customer_id", "journeys")
    flagged = churners.join(counts, "customer_id", "left")
    summary = flagged.agg(
        F.count(F.lit(1)).alias("churners"),
        F.count_if(F.col("journeys") > 1).alias("came_back"),
    ).withColumn("came_back_pct", percent_half_even("came_back", "churners", 2))
    returners = flagged.where(F.col("journeys") > 1).select("customer_id")
    gaps = journey_returns(journeys).join(returners, "customer_id", "left_semi")
    stats = describe(gaps, "gap_days", prefix="gap_").withColumnRenamed("gap_n", "gap_count")
    return one_row_join(summary, stats).select(*WINBACK_COLUMNS)


def winback_at_month(journeys: DataFrame, month: int = 2) -> DataFrame:
    """Customers with a journey whose last active month index is exactly ``month``, and how many came back."""
    tenure = journey_spans(journeys).groupBy("customer_id", "journey_no").agg(F.max("last_index").alias("tenure"))
    return _winback(tenure.where(F.col("tenure") == month), journeys)


def winback_early_churners(journeys: DataFrame, max_tenure: int = 2) -> DataFrame:
    """Customers with a journey of tenure at most ``max_tenure`` (no monthly expansion), and how many came back."""
    tenure = journey_tenure(journeys)
    return _winback(tenure.where(F.col("tenure") <= max_tenure), journeys)
