"""Refunded payments, told from the versions of each payment line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import parse_amount
from retentio.operators.cleaning import DELETE_KIND
from retentio.operators.joins import broadcast_if_small


def _version(revision, resent: int, kind):
    """One version of a line; versions compare by revision, and a re-delivery follows the original."""
    return F.struct(
        F.struct(revision.cast("int").alias("revision"), F.lit(resent).alias("resent")).alias("place"), kind.alias("kind"),
        parse_amount("revenue_raw").alias("amount"), "exported_at", "customer_id", "subscription_id",
    ).alias("version")


def refunded_payments(payments: DataFrame, reexports: DataFrame) -> DataFrame:
    """One row per line whose newest version takes the money back.

    That is a negative amount, or 0 where an earlier version had a positive one. A line
    that always was 0 was free; a withdrawn line, or one whose newest amount is
    missing, is no refund. ``paid_amount`` is the latest positive amount (null if there
    never was one), and ``refunded_at`` the export time of the first version behind it with
    an amount of 0 or less.

    Versions are gathered for re-sent lines only. Any other line has one
    version, and only a negative amount matters there.
    """
    original = _version(F.lit(0), 0, F.lit("update"))
    resent_lines = broadcast_if_small(reexports.select("line_no").distinct())
    once = payments.where(parse_amount("revenue_raw") < 0).join(resent_lines, "line_no", "left_anti")
    again = payments.join(resent_lines, "line_no", "left_semi").select("line_no", original).unionByName(
        reexports.select("line_no", _version(F.col("revision"), 1, F.col("change_kind")))
    )
    histories = again.groupBy("line_no").agg(F.array_sort(F.collect_set("version")).alias("versions")).where(
        F.exists("versions", lambda v: v["place"]["resent"] == 0)
    )
    lines = once.select("line_no", F.array(original).alias("versions")).unionByName(histories).select(
        "line_no", "versions", F.element_at("versions", -1).alias("newest"),
        F.try_element_at(F.filter("versions", lambda v: v["amount"] > 0), F.lit(-1)).alias("paid"),
    )
    taken_back = F.filter("versions", lambda v: (v["amount"] <= 0) & (F.col("paid").isNull() | (v["place"] > F.col("paid.place"))))
    refunded = (F.col("newest.amount") < 0) | ((F.col("newest.amount") == 0) & F.col("paid").isNotNull())
    return lines.where((F.col("newest.kind") != DELETE_KIND) & refunded).select(
        "line_no", "newest.customer_id", "newest.subscription_id", F.col("paid.amount").alias("paid_amount"),
        F.col("newest.amount").alias("booked_amount"), taken_back[0]["exported_at"].alias("refunded_at"),
    )


def upgrades_without_refunds(upgrades: DataFrame, refunds: DataFrame) -> DataFrame:
    """The revenue upgrades where neither the subscription nor the one before it has a refunded line."""
    touched = broadcast_if_small(refunds.select(F.col("subscription_id").alias("_refunded")).where("_refunded is not null").distinct())
    for subscription in ("subscription_id", "prev_subscription_id"):
        upgrades = upgrades.join(touched, F.col(subscription) == F.col("_refunded"), "left_anti")
    return upgrades
