"""Readers of the export tables stored as Parquet under a data folder."""

import os

from pyspark.sql import DataFrame, SparkSession

from retentio.sources.schemas import COUPONS_SCHEMA, PAYMENTS_SCHEMA, REEXPORTS_SCHEMA, conform


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments export, checked against and cast to :data:`PAYMENTS_SCHEMA`."""
    return conform(spark.read.parquet(table_path(data_dir, "payments")), PAYMENTS_SCHEMA, "payments")


def load_reexports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later re-deliveries of export lines, cast to :data:`REEXPORTS_SCHEMA`."""
    return conform(
        spark.read.parquet(table_path(data_dir, "payment_reexports")),
        REEXPORTS_SCHEMA,
        "payment_reexports",
    )


def load_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coupon lookup, cast to :data:`COUPONS_SCHEMA` (extra columns kept)."""
    return conform(
        spark.read.parquet(table_path(data_dir, "coupons")), COUPONS_SCHEMA, "coupons", keep_extra=True
    )
