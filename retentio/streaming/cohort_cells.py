"""Cohort cells maintained by deltas while the export and its re-deliveries stream in.

Cohort cells need only two facts per customer, both additive:

* ``cover[c, m]``: how many live cleaned lines of customer ``c`` cover
  calendar month ``m`` (the customer is active in ``m`` when it is positive);
* ``starts[c, s]``: how many live cleaned lines of ``c`` have their order in
  month ``s`` (the cohort is the smallest ``s`` with a positive count).

A line is *live* once its original has arrived and while its newest version
is not a withdrawal, and *cleaned* when it has a customer and both part
dates. The stream itself keeps no state: each micro-batch stores the line
versions it brought under its batch id, in blocks of line numbers. Of the
lines it touches it then reads all versions, from their blocks only; those
with a lower batch id give the line before this batch, all of them the line
now. Each micro-batch turns those pairs into ``-1``/``+1`` deltas of
``cover`` and ``starts`` and appends them under its batch id.

Only the customers touched by a batch can change their cells. For them the
batch reads their summed counts before and after the batch (at most one row
per customer and month, whatever the customer's size), derives their cell
rows before and after, and appends the difference as cell deltas. The cells
are the sums of those deltas: a small table of cohorts x months.

Every ``compact_every``-th batch also folds the previous snapshot and the
deltas since into a new snapshot of the summed counts and of the cells, so
reads touch one snapshot plus fewer than ``compact_every`` batches of
deltas (older delta folders are pruned by their ``batch_id`` partition,
never read again). Snapshot ids follow from batch ids alone, so the
interval must stay the same for a table folder.

Every write goes to a folder named after the batch id and overwrites it, so
a replayed batch after a failure neither loses nor doubles anything; the
source offsets live in the checkpoint folder. No line
is dropped for lateness: there is no watermark.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from retentio.functions import month_floor, month_index, part_timestamp, percent_half_even
from retentio.operators.cleaning import DELETE_KIND
from retentio.operators.months import expand_months
from retentio.sources.schemas import PAYMENTS_SCHEMA, REEXPORTS_SCHEMA

# Columns of a line version that the cells depend on.
_TRACKED = ["customer_id", "start_year", "start_month", "start_day", "end_year", "end_month", "end_day"]
_VERSION_SCHEMA = (
    "line_no bigint, revision int, resent int, change_kind string, customer_id bigint, start_year int, start_month int, "
    "start_day int, end_year int, end_month int, end_day int, batch_id bigint, block bigint"
)
# Line numbers in one block of stored versions.
LINES_PER_BLOCK = 50_000_000
# Micro-batches between two snapshots of the summed counts and cells.
COMPACT_EVERY = 50
# Keys of the three summed tables kept by deltas, and their signed rows' schema.
_KEYS = {"cover": ["customer_id", "month"], "start": ["customer_id", "month"], "cell": ["cohort", "month_index"]}
_SIGNED_SCHEMA = {
    "cover": "customer_id bigint, month date, d bigint",
    "start": "customer_id bigint, month date, d bigint",
    "cell": "cohort date, month_index int, d bigint",
}


def _version_stream(spark: SparkSession, payments_path: str, reexports_path: str,
                    max_files: int | None) -> DataFrame:
    from retentio.streaming.current import stream_source

    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    payments = reader.schema(PAYMENTS_SCHEMA).parquet(stream_source(payments_path))
    reexports = reader.schema(REEXPORTS_SCHEMA).parquet(stream_source(reexports_path))
    original = payments.select(
        "line_no", F.lit(0).alias("revision"), F.lit(0).alias("resent"), F.lit("update").alias("change_kind"),
        *_TRACKED,
    )
    resent = reexports.select(
        "line_no", F.col("revision").cast("int").alias("revision"), F.lit(1).alias("resent"), "change_kind",
        *_TRACKED,
    )
    return original.unionByName(resent)


def _touched_lines(batch: DataFrame, batch_id: int, table_dir: str) -> DataFrame:
    """Store the versions that a batch brings; return the lines it touches with all their versions so far."""
    spark, root = batch.sparkSession, _folder(table_dir, "line_versions")
    blocks = batch.withColumn("block", F.floor(F.col("line_no") / LINES_PER_BLOCK))
    blocks.write.mode("overwrite").partitionBy("block").parquet(os.path.join(root, f"batch_id={batch_id}"))
    stored = spark.read.schema(_VERSION_SCHEMA).parquet(root)
    touched = stored.where(F.col("batch_id") == batch_id).select("block", "line_no").distinct()
    seen = stored.where(F.col("batch_id") <= batch_id).join(touched, ["block", "line_no"], "left_semi")
    return seen.groupBy("line_no").agg(
        F.collect_set(F.struct("revision", "resent", "batch_id", "change_kind", *_TRACKED)).alias("versions")
    )


def _changes(lines: DataFrame, batch_id: int) -> DataFrame:
    """Per touched line: liveness and tracked values before batch ``batch_id`` (``old_``) and now (``new_``).

    The newest version is the largest ``(revision, resent)``.
    """
    earlier = F.filter("versions", lambda v: v["batch_id"] < batch_id)
    old_best, new_best = F.array_max(earlier), F.array_max("versions")
    old_orig = F.exists(earlier, lambda v: v["resent"] == 0)
    new_orig = F.exists("versions", lambda v: v["resent"] == 0)
    out = lines.select(
        "line_no",
        (old_orig & old_best.isNotNull() & (old_best["change_kind"] != F.lit(DELETE_KIND))).alias("old_live"),
        *[old_best[c].alias(f"old_{c}") for c in _TRACKED],
        (new_orig & (new_best["change_kind"] != F.lit(DELETE_KIND))).alias("new_live"),
        *[new_best[c].alias(f"new_{c}") for c in _TRACKED],
    )
    return out.select(
        "line_no",
        F.coalesce(F.col("old_live"), F.lit(False)).alias("old_live"), *[f"old_{c}" for c in _TRACKED],
        F.coalesce(F.col("new_live"), F.lit(False)).alias("new_live"), *[f"new_{c}" for c in _TRACKED],
    )


def _contributions(changes: DataFrame, side: str, sign: int) -> tuple[DataFrame, DataFrame]:
    """Cover and start deltas of one side (``old_`` with -1, ``new_`` with +1) of the changed lines."""
    p = side
    lines = changes.where(F.col(f"{p}live")).select(
        F.col(f"{p}customer_id").alias("customer_id"),
        part_timestamp(f"{p}start_year", f"{p}start_month", f"{p}start_day").alias("start_ts"),
        part_timestamp(f"{p}end_year", f"{p}end_month", f"{p}end_day").alias("end_ts"),
    ).where(F.col("customer_id").isNotNull() & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    cover = expand_months(lines).select("customer_id", "month", F.lit(sign).alias("d"))
    starts = lines.select("customer_id", month_floor("start_ts").alias("month"), F.lit(sign).alias("d"))
    return cover, starts


def _folder(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, name)


def _deltas_dir(table_dir: str, kind: str) -> str:
    return _folder(table_dir, f"{kind}_deltas")


def _snapshot_dir(table_dir: str, kind: str, snap: int) -> str:
    return os.path.join(_folder(table_dir, f"{kind}_snapshots"), f"upto={snap}")


def _snapshot_at_or_before(batch_id: int, every: int) -> int:
    """Id of the newest snapshot covering batches up to ``batch_id`` (-1: none yet)."""
    return (batch_id + 1) // every * every - 1


def _read_or_none(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        # Only an absent folder means that there is nothing yet; a damaged one is an error.
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _summed_signed(spark: SparkSession, table_dir: str, kind: str, snap: int, upto: int):
    """Signed rows ``(*keys, d)`` whose sum per key is the count over batches up to ``upto``.

    Reads snapshot ``snap`` (when ``snap >= 0``) and the deltas of batches
    after it; None when there is nothing yet.
    """
    keys = _KEYS[kind]
    parts = []
    deltas = _read_or_none(spark, _deltas_dir(table_dir, kind))
    if deltas is not None:
        parts.append(
            deltas.where((F.col("batch_id") > snap) & (F.col("batch_id") <= upto)).select(*keys, "d")
        )
    if snap >= 0:
        parts.append(spark.read.parquet(_snapshot_dir(table_dir, kind, snap)).select(*keys, F.col("n").alias("d")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _summed(spark: SparkSession, table_dir: str, name: str, customers: DataFrame, upto: int,
            every: int = COMPACT_EVERY) -> DataFrame:
    """``(customer_id, month, n)`` summed over batches up to ``upto`` for the given customers, n > 0."""
    kind = name.removesuffix("_deltas")
    signed = _summed_signed(spark, table_dir, kind, _snapshot_at_or_before(upto, every), upto)
    if signed is None:
        return spark.createDataFrame([], "customer_id bigint, month date, n bigint")
    return (
        signed.join(customers, "customer_id", "left_semi")
        .groupBy("customer_id", "month")
        .agg(F.sum("d").alias("n"))
        .where(F.col("n") > 0)
    )


def _write_snapshot(spark: SparkSession, table_dir: str, kind: str, batch_id: int, every: int) -> None:
    """Fold the previous snapshot and the deltas since into snapshot ``batch_id`` (keys with a non-zero sum)."""
    signed = _summed_signed(spark, table_dir, kind, batch_id - every, batch_id)
    keys = _KEYS[kind]
    if signed is None:
        signed = spark.createDataFrame([], _SIGNED_SCHEMA[kind])
    (
        signed.groupBy(*keys).agg(F.sum("d").cast("long").alias("n"))
        .where(F.col("n") != 0)
        .write.mode("overwrite")
        .parquet(_snapshot_dir(table_dir, kind, batch_id))
    )


def _cell_rows(cover: DataFrame, starts: DataFrame) -> DataFrame:
    """``(cohort, month_index)`` rows of the customers described by summed cover and start counts."""
    cohorts = starts.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    return cover.join(cohorts, "customer_id").select(
        "cohort", month_index("month", "cohort").alias("month_index")
    )


def _apply_batch(changes: DataFrame, batch_id: int, table_dir: str, every: int = COMPACT_EVERY) -> None:
    spark = changes.sparkSession
    changes = changes.persist()
    try:
        old_cover, old_starts = _contributions(changes, "old_", -1)
        new_cover, new_starts = _contributions(changes, "new_", 1)
        for name, parts in (("cover_deltas", (old_cover, new_cover)), ("start_deltas", (old_starts, new_starts))):
            (
                parts[0].unionByName(parts[1])
                .groupBy("customer_id", "month")
                .agg(F.sum("d").alias("d"))
                .where(F.col("d") != 0)
                .write.mode("overwrite")
                .parquet(os.path.join(_folder(table_dir, name), f"batch_id={batch_id}"))
            )
        compact = _snapshot_at_or_before(batch_id, every) == batch_id
        if compact:
            # Written before the counts below are read: the counts after this
            # batch then come from this snapshot alone.
            for kind in ("cover", "start"):
                _write_snapshot(spark, table_dir, kind, batch_id, every)
        touched = (
            changes.select(F.col("old_customer_id").alias("customer_id"))
            .unionByName(changes.select(F.col("new_customer_id").alias("customer_id")))
            .where(F.col("customer_id").isNotNull())
            .distinct()
        )
        before = _cell_rows(
            _summed(spark, table_dir, "cover_deltas", touched, batch_id - 1, every),
            _summed(spark, table_dir, "start_deltas", touched, batch_id - 1, every),
        ).select("cohort", "month_index", F.lit(-1).alias("d"))
        after = _cell_rows(
            _summed(spark, table_dir, "cover_deltas", touched, batch_id, every),
            _summed(spark, table_dir, "start_deltas", touched, batch_id, every),
        ).select("cohort", "month_index", F.lit(1).alias("d"))
        (
            before.unionByName(after)
            .groupBy("cohort", "month_index")
            .agg(F.sum("d").alias("d"))
            .where(F.col("d") != 0)
            .write.mode("overwrite")
            .parquet(os.path.join(_folder(table_dir, "cell_deltas"), f"batch_id={batch_id}"))
        )
        if compact:
            _write_snapshot(spark, table_dir, "cell", batch_id, every)
    finally:
        changes.unpersist()


def start_cohort_cells(spark: SparkSession, payments_path: str, reexports_path: str, table_dir: str,
                       checkpoint_dir: str, available_now: bool = True, max_files: int | None = None,
                       compact_every: int = COMPACT_EVERY):
    """Start the stream maintaining cohort cells by deltas in ``table_dir``; returns the running query.

    ``compact_every`` is the number of micro-batches between snapshots; keep
    it the same for every run on one ``table_dir``.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = _touched_lines(batch, batch_id, table_dir)
        _apply_batch(_changes(lines, batch_id), batch_id, table_dir, compact_every)

    versions = _version_stream(spark, payments_path, reexports_path, max_files)
    writer = versions.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


CELL_COLUMNS = ["cohort", "month_index", "initial_customers", "active_customers", "retention_pct"]


def _latest_cell_snapshot(spark: SparkSession, table_dir: str) -> int:
    snaps = _read_or_none(spark, _folder(table_dir, "cell_snapshots"))
    if snaps is None:
        return -1
    latest = snaps.agg(F.max("upto")).first()[0]
    return -1 if latest is None else int(latest)


def read_cohort_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current cohort cells: the newest cell snapshot plus later cell deltas, with sizes and rounded percents."""
    signed = _summed_signed(spark, table_dir, "cell", _latest_cell_snapshot(spark, table_dir), 2 ** 62)
    if signed is None:
        return spark.createDataFrame(
            [], "cohort date, month_index int, initial_customers bigint, active_customers bigint, retention_pct double"
        )
    counts = (
        signed
        .groupBy("cohort", "month_index")
        .agg(F.sum("d").cast("long").alias("active_customers"))
        .where(F.col("active_customers") > 0)
    )
    initial = counts.where(F.col("month_index") == 0).select(
        "cohort", F.col("active_customers").alias("initial_customers")
    )
    return (
        counts.join(initial, "cohort")
        .withColumn("retention_pct", percent_half_even("active_customers", "initial_customers", 2))
        .select(*CELL_COLUMNS)
        .orderBy("cohort", "month_index")
    )
