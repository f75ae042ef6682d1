"""Checking a new export line by line before any analysis reads it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import is_monthly, parse_amount, part_timestamp, text_timestamp
from retentio.operators.cleaning import dedupe_payment_lines
from retentio.operators.joins import broadcast_if_small
from retentio.sources.files import read_report, write_report
from retentio.sources.storage import materialise


def judged_lines(payments: DataFrame) -> DataFrame:
    """Every line unchanged, with the list ``findings`` of what is wrong with it (empty: nothing).

    * ``no_subscription``, ``no_customer``: the id is missing;
    * ``no_start``, ``no_end``: neither text nor parts give a date. A monthly plan with
      a start needs no end, as its end can be imputed;
    * ``reversed``: the end lies before the start;
    * ``bad_revenue``: there is an amount, but it is not a number;
    * ``copy``: an equal line stands earlier in the export.

    Only the numbers of copied lines are joined back, so the lines themselves are
    not shuffled while those numbers fit a broadcast.
    """
    kept = dedupe_payment_lines(payments).select("line_no")
    copies = materialise(payments.select("line_no").join(kept, "line_no", "left_anti"))
    start = F.coalesce(text_timestamp("start_raw"), part_timestamp("start_year", "start_month", "start_day"))
    end = F.coalesce(text_timestamp("end_raw"), part_timestamp("end_year", "end_month", "end_day"))
    imputable = F.coalesce(is_monthly("frequency"), F.lit(False)) & start.isNotNull()
    found = {
        "no_subscription": F.col("subscription_id").isNull(),
        "no_customer": F.col("customer_id").isNull(),
        "no_start": start.isNull(),
        "no_end": end.isNull() & ~imputable,
        "reversed": end < start,
        "bad_revenue": F.col("revenue_raw").isNotNull() & parse_amount("revenue_raw").isNull(),
        "copy": F.col("_copy").isNotNull(),
    }
    marked = payments.join(broadcast_if_small(copies.withColumn("_copy", F.lit(True))), "line_no", "left")
    findings = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in found.items()]))
    return marked.select(*[payments[c] for c in payments.columns], findings.alias("findings"))


def export_quarantine(payments: DataFrame, path: str) -> DataFrame:
    """Publish sound and unusable lines apart under ``path``; return one row per line and finding.

    The report's tables are ``accepted`` (lines without a finding), ``quarantined`` (all
    others, with their findings) and ``finding_counts``. They appear together or not at all.
    """
    judged = judged_lines(payments)
    sound = F.size("findings") == 0
    write_report({
        "accepted": judged.where(sound).drop("findings"),
        "quarantined": judged.where(~sound),
        "finding_counts": judged.select(F.explode("findings").alias("finding")).groupBy("finding").agg(F.count("*").alias("lines")),
    }, path)
    quarantined = read_report(payments.sparkSession, path, ["quarantined"])["quarantined"]
    return quarantined.select("line_no", F.explode("findings").alias("finding"))
