"""Customer samples, CSV exports with a byte-order mark, and written reports."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retentio.operators.sampling import sample_customers
from retentio.plans import reports
from retentio.sources.tables import load_payments


def test_sample_has_exact_size_and_keeps_whole_customers(spark, data_root):
    payments = load_payments(spark, os.path.join(data_root, "odd"))
    n = payments.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    sample = sample_customers(payments, 0.2, 42)
    chosen = sample.select("customer_id").distinct()
    assert chosen.count() == int(n * 0.2)
    assert sample.where(F.col("customer_id").isNull()).count() == 0
    full = payments.join(chosen, "customer_id", "left_semi").count()
    assert sample.count() == full


def test_sample_does_not_depend_on_split_or_order(spark, data_root):
    payments = load_payments(spark, os.path.join(data_root, "sf0.001"))
    a = {r[0] for r in sample_customers(payments, 0.2, 42).select("customer_id").distinct().collect()}
    shuffled = payments.repartition(7, "line_no").orderBy(F.rand(3))
    b = {r[0] for r in sample_customers(shuffled, 0.2, 42).select("customer_id").distinct().collect()}
    c = {r[0] for r in sample_customers(payments, 0.2, 43).select("customer_id").distinct().collect()}
    assert a == b and a != c
