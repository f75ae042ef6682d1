"""Table schemas, readers and writers."""

from retentio.sources.schemas import (
    COUPONS_SCHEMA,
    PAYMENT_COLUMNS,
    PAYMENTS_SCHEMA,
    REEXPORTS_SCHEMA,
    conform,
)
from retentio.sources.tables import load_coupons, load_payments, load_reexports

__all__ = [
    "COUPONS_SCHEMA",
    "PAYMENT_COLUMNS",
    "PAYMENTS_SCHEMA",
    "REEXPORTS_SCHEMA",
    "conform",
    "load_coupons",
    "load_payments",
    "load_reexports",
]
