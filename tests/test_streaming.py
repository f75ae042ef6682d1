"""Streamed maintenance must end equal to the batch result, across stops and restarts.

The export and its re-deliveries are split into several files that arrive
in three waves; re-deliveries of the last wave's lines arrive in the first
wave, before their originals. The stream is stopped after each wave and
restarted from its checkpoint.
"""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from retentio.operators.cleaning import clean_payment_lines, current_payments
from retentio.plans.cohorts import cohort_retention, customer_months
from retentio.sources.tables import load_payments, load_reexports
from retentio.streaming.cohort_cells import read_cohort_cells, start_cohort_cells
from retentio.streaming.current import read_current_payments, start_current_payments
from tests.conftest import assert_same_rows, rows_of_spark


def _waves(spark, data_dir, root):
    payments = load_payments(spark, data_dir)
    reexports = load_reexports(spark, data_dir)
    hi = payments.agg(F.max("line_no")).first()[0]
    cut1, cut2 = hi // 3, 2 * hi // 3
    pay_dir, re_dir = os.path.join(root, "payments"), os.path.join(root, "reexports")
    waves = [
        (payments.where(F.col("line_no") <= cut1), reexports.where(F.col("line_no") > cut2)),
        (payments.where((F.col("line_no") > cut1) & (F.col("line_no") <= cut2)), reexports.where(F.col("line_no") <= cut1)),
        (payments.where(F.col("line_no") > cut2), reexports.where((F.col("line_no") > cut1) & (F.col("line_no") <= cut2))),
    ]
    return payments, reexports, pay_dir, re_dir, waves


def _drop_wave(i, wave, pay_dir, re_dir):
    p, r = wave
    p.coalesce(2).write.mode("overwrite").parquet(os.path.join(pay_dir, f"wave={i}"))
    r.coalesce(1).write.mode("overwrite").parquet(os.path.join(re_dir, f"wave={i}"))


def _glob(d):
    return os.path.join(d, "wave=*", "*.parquet")


def test_current_payments_survive_restarts(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-stream-")
    payments, reexports, pay_dir, re_dir, waves = _waves(spark, os.path.join(data_root, "sf0.001"), root)
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    for i, wave in enumerate(waves):
        _drop_wave(i, wave, pay_dir, re_dir)
        q = start_current_payments(spark, _glob(pay_dir), _glob(re_dir), table, ckpt, max_files=1)
        q.awaitTermination()
    # a replayed restart with nothing new changes nothing
    start_current_payments(spark, _glob(pay_dir), _glob(re_dir), table, ckpt).awaitTermination()
    got = read_current_payments(spark, table)
    want = current_payments(payments, reexports)
    assert got.columns == want.columns
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), got.columns, "stream")


def test_incremental_cohort_cells_equal_batch(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-stream-")
    payments, reexports, pay_dir, re_dir, waves = _waves(spark, os.path.join(data_root, "sf0.001"), root)
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    for i, wave in enumerate(waves):
        _drop_wave(i, wave, pay_dir, re_dir)
        start_cohort_cells(spark, _glob(pay_dir), _glob(re_dir), table, ckpt, max_files=1).awaitTermination()
    # a restart with nothing new changes nothing
    start_cohort_cells(spark, _glob(pay_dir), _glob(re_dir), table, ckpt).awaitTermination()
    got = read_cohort_cells(spark, table)
    want = cohort_retention(customer_months(clean_payment_lines(current_payments(payments, reexports))))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), got.columns, "cells")


@pytest.mark.parametrize("every", [1, 2])
def test_incremental_cohort_cells_with_frequent_snapshots(spark, data_root, every):
    root = tempfile.mkdtemp(prefix="run-stream-")
    payments, reexports, pay_dir, re_dir, waves = _waves(spark, os.path.join(data_root, "odd"), root)
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    for i, wave in enumerate(waves):
        _drop_wave(i, wave, pay_dir, re_dir)
        start_cohort_cells(spark, _glob(pay_dir), _glob(re_dir), table, ckpt, max_files=1,
                           compact_every=every).awaitTermination()
    # more batches than the interval ran, so snapshots of counts and cells exist,
    # and with an interval of 1 each snapshot is built from the one before
    for kind in ("cover", "start", "cell"):
        assert os.path.isdir(os.path.join(table, f"{kind}_snapshots", "upto=1")), kind
        if every == 1:
            assert os.path.isdir(os.path.join(table, f"{kind}_snapshots", "upto=2")), kind
    got = read_cohort_cells(spark, table)
    want = cohort_retention(customer_months(clean_payment_lines(current_payments(payments, reexports))))
    assert got.count() > 0
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), got.columns, "cells with snapshots")
