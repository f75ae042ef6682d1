"""Declared schemas of the export tables.

Inputs are never trusted to carry the right types: every reader checks that
the declared columns are present and casts them to the declared types, so a
CSV export and a Parquet export give identical DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(spec):
    return [StructField(name, dtype, True) for name, dtype in spec]


_PAYMENT_FIELDS = [
    ("line_no", LongType()),
    ("customer_id", LongType()),
    ("subscription_id", LongType()),
    ("start_raw", StringType()),
    ("start_year", IntegerType()),
    ("start_month", IntegerType()),
    ("start_day", IntegerType()),
    ("end_raw", StringType()),
    ("end_year", IntegerType()),
    ("end_month", IntegerType()),
    ("end_day", IntegerType()),
    ("frequency", StringType()),
    ("txn_type", StringType()),
    ("payment_origin", StringType()),
    ("psp", StringType()),
    ("source", StringType()),
    ("medium", StringType()),
    ("campaign", StringType()),
    ("coupon_code", StringType()),
    ("custom_discount", StringType()),
    ("paid_date_raw", StringType()),
    ("revenue_raw", StringType()),
    ("exported_at", TimestampNTZType()),
]

# One row per exported payment line; line_no gives the export order.
PAYMENTS_SCHEMA = StructType(_fields(_PAYMENT_FIELDS))
PAYMENT_COLUMNS = [name for name, _ in _PAYMENT_FIELDS]

# Later re-deliveries: the full line again, with a revision and a change kind.
REEXPORTS_SCHEMA = StructType(
    _fields(
        [("line_no", LongType()), ("revision", IntegerType()), ("change_kind", StringType())]
        + _PAYMENT_FIELDS[1:]
    )
)

# Coupon lookup; coupon_id is not unique.
COUPONS_SCHEMA = StructType(
    _fields(
        [
            ("coupon_id", StringType()),
            ("coupon_name", StringType()),
            ("discount_kind", StringType()),
            ("discount_value", DoubleType()),
            ("valid_from", TimestampNTZType()),
            ("valid_to", TimestampNTZType()),
        ]
    )
)


class SchemaError(ValueError):
    """An input table lacks a declared column or has one of the wrong kind."""


def conform(df: DataFrame, schema: StructType, table: str, keep_extra: bool = False) -> DataFrame:
    """Check ``df`` against a declared schema and cast it to the declared types.

    Missing columns raise :class:`SchemaError`. A column whose type differs
    is cast; text that does not fit the declared type becomes null rather
    than failing the whole load. Extra columns are dropped unless
    ``keep_extra`` is set, in which case they follow the declared ones.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"{table}: missing declared columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if present[f.name] != f.dataType:
            c = c.try_cast(f.dataType) if isinstance(present[f.name], StringType) else c.cast(f.dataType)
        cols.append(c.alias(f.name))
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols += [F.col(n) for n in df.columns if n not in declared]
    return df.select(*cols)
