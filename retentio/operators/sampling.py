"""Repeatable customer samples of an exact size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the customer hash used to find the sample boundary.
BOUNDARY_BITS = 16


def _customer_hash(seed: int):
    return F.xxhash64(F.lit(seed).cast("long"), F.col("customer_id").cast("long"))


def sample_customers(payments: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Every line of exactly ``floor(n x fraction)`` customers chosen by a seeded hash.

    Customers are ordered by ``xxhash64(seed, customer_id)`` (ties by id)
    and the first ones are taken, so the choice depends only on the seed
    and the ids, never on how the data is split or ordered. Lines without a
    customer are never returned.

    The cut-off is found without sorting all customers: customers are
    counted per hash prefix (at most 65,536 counts), the prefix holding the
    cut-off is located, and only that prefix's customers are sorted. The
    lines are then kept by a plain filter on the hash, with no join.
    """
    ids = payments.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    ids = ids.withColumn("_h", _customer_hash(seed)).withColumn("_b", F.shiftright("_h", 64 - BOUNDARY_BITS))
    buckets = sorted((r["_b"], r["count"]) for r in ids.groupBy("_b").count().collect())
    n = sum(c for _, c in buckets)
    k = int(n * fraction)
    chosen_none = payments.where(F.lit(False))
    if k <= 0:
        return chosen_none
    before = 0
    for bucket, count in buckets:
        if before + count >= k:
            need = k - before
            break
        before += count
    last = (
        ids.where(F.col("_b") == bucket)
        .orderBy("_h", "customer_id")
        .limit(need)
        .agg(F.max(F.struct("_h", "customer_id")).alias("m"))
        .first()["m"]
    )
    h = _customer_hash(seed)
    cut_h, cut_id = last["_h"], last["customer_id"]
    keep = (h < F.lit(cut_h)) | ((h == F.lit(cut_h)) & (F.col("customer_id") <= F.lit(cut_id)))
    return payments.where(F.col("customer_id").isNotNull() & keep)
