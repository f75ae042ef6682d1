"""Keep the current payments table, and the cohort cells built on it, up to date from streams.

The export and its re-deliveries are read as file streams, in any order of
arrival. The stream keeps no state: each micro-batch stores the line versions
it brought in a folder named after the batch id, overwriting it if the batch
is replayed, so a stop and restart at any point neither loses nor doubles a
line. Every version is stored once, so readers read as much as has arrived,
however many batches brought it. They take the newest version of each line
(highest revision; a re-delivery wins a tie with the original) and leave out
lines whose newest version withdraws them or whose original has not arrived
yet.

No line is ever dropped for lateness: there is no watermark, because a
re-delivery may come years after its line.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators.cleaning import DELETE_KIND
from retentio.sources.schemas import PAYMENT_COLUMNS, PAYMENTS_SCHEMA, REEXPORTS_SCHEMA
from retentio.sources.storage import new_run_dir
from retentio.sources.tables import table_path

_VALUE_COLUMNS = [c for c in PAYMENT_COLUMNS if c != "line_no"]


def _versions(payments_stream: DataFrame, reexports_stream: DataFrame) -> DataFrame:
    original = payments_stream.select(
        *PAYMENT_COLUMNS, F.lit(0).alias("revision"), F.lit("update").alias("change_kind"),
        F.lit(0).alias("_resent"),
    )
    resent = reexports_stream.select(
        *PAYMENT_COLUMNS, F.col("revision").cast("int").alias("revision"), "change_kind",
        F.lit(1).alias("_resent"),
    )
    return original.unionByName(resent)


def _line_states(versions: DataFrame) -> DataFrame:
    return versions.groupBy("line_no").agg(
        F.max_by(F.struct(*_VALUE_COLUMNS, "revision", "change_kind"), F.struct("revision", "_resent")).alias("v"),
        F.min("_resent").alias("_first_source"),
    )


def _versions_dir(table_dir: str) -> str:
    return os.path.join(table_dir, "line_versions")


def read_current_payments(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current payments table: newest version of each line, live lines only."""
    latest = _line_states(spark.read.parquet(_versions_dir(table_dir)))
    return latest.where((F.col("_first_source") == 0) & (F.col("v.change_kind") != F.lit(DELETE_KIND))).select(
        "line_no", *[F.col(f"v.{c}").alias(c) for c in _VALUE_COLUMNS], F.col("v.revision").alias("revision")
    )


def stream_source(path: str) -> str:
    """A file-stream source path: a folder as is; a single file as a one-file glob.

    Exports normally arrive as new files in a folder; a table stored as one
    file is read through a glob matching only that file.
    """
    if os.path.isfile(path) and not any(ch in path for ch in "*?[{"):
        head, tail = os.path.split(path)
        return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
    return path


def _read_streams(spark: SparkSession, payments_path: str, reexports_path: str, max_files: int | None):
    payments_path, reexports_path = stream_source(payments_path), stream_source(reexports_path)
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    payments = reader.schema(PAYMENTS_SCHEMA).parquet(payments_path)
    reexports = reader.schema(REEXPORTS_SCHEMA).parquet(reexports_path)
    return payments, reexports


def start_current_payments(spark: SparkSession, payments_path: str, reexports_path: str, table_dir: str,
                           checkpoint_dir: str, available_now: bool = True, max_files: int | None = None,
                           on_batch=None):
    """Start the stream that adds line versions to ``table_dir``; returns the running query.

    ``on_batch(spark, batch_id)`` runs after each batch is stored, for
    tables derived from the current payments.
    """
    payments, reexports = _read_streams(spark, payments_path, reexports_path, max_files)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(_versions_dir(table_dir), f"batch_id={batch_id}"))
        if on_batch is not None:
            on_batch(batch.sparkSession, batch_id)

    writer = (
        _versions(payments, reexports)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(store)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_current_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export and its re-deliveries into a fresh current payments table and return it."""
    run = new_run_dir(spark, "stream_current_payments")
    q = start_current_payments(
        spark, table_path(data_dir, "payments"), table_path(data_dir, "payment_reexports"),
        os.path.join(run, "table"), os.path.join(run, "checkpoint"),
    )
    q.awaitTermination()
    return read_current_payments(spark, os.path.join(run, "table"))


def incremental_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export and re-deliveries, maintaining cohort cells by deltas.

    Once the stream has taken in everything, the current cells are written
    as a table beside the deltas (for readers that want plain cells) and
    returned from there.
    """
    from retentio.streaming.cohort_cells import read_cohort_cells, start_cohort_cells

    run = new_run_dir(spark, "incremental_cohort_retention")
    q = start_cohort_cells(
        spark, table_path(data_dir, "payments"), table_path(data_dir, "payment_reexports"),
        os.path.join(run, "table"), os.path.join(run, "checkpoint"),
    )
    q.awaitTermination()
    cells_dir = os.path.join(run, "cells")
    read_cohort_cells(spark, os.path.join(run, "table")).write.mode("overwrite").parquet(cells_dir)
    return spark.read.parquet(cells_dir)
