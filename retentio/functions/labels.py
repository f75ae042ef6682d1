"""Categorical labels derived from the export's text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentio.functions._util import col

# Offer shown for a subscription with neither a campaign nor a coupon code.
DEFAULT_OFFER = "Offre Standard"

# Revenue bands, right-closed: (0,5], (5,10], (10,15], (15,20], above 20.
REVENUE_BANDS = (
    (0, "0-5€"),
    (5, "5-10€"),
    (10, "10-15€"),
    (15, "15-20€"),
    (20, ">20€"),
)

# Payment provider shown when none is recorded: bank card.
DEFAULT_PSP = "CB"


def contains_any(c, tokens) -> Column:
    """Lower-cased text contains one of the tokens; null text is false."""
    low = F.lower(col(c))
    cond = F.lit(False)
    for t in tokens:
        cond = cond | low.contains(t)
    return F.coalesce(cond, F.lit(False))


def is_monthly(frequency) -> Column:
    """A monthly plan: lower-cased frequency contains ``monthly``.

    So ``Monthly``, `` monthly `` and ``bimonthly`` qualify, while ``mensuel``
    and null do not.
    """
    return contains_any(frequency, ("monthly",))


def offer_name(campaign="campaign", coupon_code="coupon_code", default=DEFAULT_OFFER) -> Column:
    """The campaign, else the coupon code, else the standard offer."""
    return F.coalesce(col(campaign), col(coupon_code), F.lit(default))


def revenue_band(revenue) -> Column:
    """Right-closed revenue band; 0, negative and null revenue get no band."""
    r = col(revenue)
    expr = None
    for lower, label in reversed(REVENUE_BANDS):
        expr = F.when(r > lower, F.lit(label)) if expr is None else expr.when(r > lower, F.lit(label))
    return expr


def text_label(c, max_len: int = 20) -> Column:
    """Short display label: the text cut to its first ``max_len`` characters."""
    return F.substring(col(c).cast("string"), 1, max_len)
