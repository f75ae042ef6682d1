"""Join helpers with checked broadcasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.sources.storage import materialise

# Largest lookup broadcast to every task without further thought.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Rows of one key that a task of a shuffled lookup join takes.
DEFAULT_ROWS_PER_TASK = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs one small job. Above the limit the table is returned as
    is and Spark plans a shuffle join (or converts it at run time when
    adaptive execution measures it small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_lookup(left: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                max_rows: int = DEFAULT_BROADCAST_ROWS, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Left join to a lookup of any size: all columns of ``left``, then all of ``lookup``.

    A small lookup is broadcast. A larger one is shuffled, and then no task gets much more than
    ``rows_per_task`` rows for one key: rows without a key pass by the join, and the rows of a very
    common key are dealt over several parts, each with its own copy of the key's lookup rows.
    """
    rows, found = left.select(F.struct("*").alias("_left"), F.col(key).alias("_key")), lookup.select(F.struct("*").alias("_right"), F.col(lookup_key).alias("_key"))
    side = broadcast_if_small(found, max_rows)
    if side is not found:
        # Rows stay as they are, and so keep the partitions and order they came in.
        return left.join(side, F.col(key) == F.col("_key"), "left").select("*", "_right.*").drop("_key", "_right")
    common = rows.where("_key is not null").groupBy("_key").agg(F.ceil(F.count("*") / rows_per_task).cast("int").alias("_parts")).where("_parts > 1")
    common = broadcast_if_small(materialise(common), max_rows)
    # A part follows from the row itself, so a repeated task deals it out the same way.
    part = F.coalesce(F.pmod(F.xxhash64("_left"), "_parts"), F.lit(0)).cast("int")
    dealt = rows.where("_key is not null").join(common, "_key", "left").select("_left", "_key", part.alias("_part"))
    copies = found.join(common, "_key", "left").select("_right", "_key", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)).alias("_part"))
    keyless = rows.where("_key is null").select("_left", F.lit(None).cast(found.schema["_right"].dataType).alias("_right"))
    return dealt.join(copies, ["_key", "_part"], "left").select("_left", "_right").unionByName(keyless).select("_left.*", "_right.*")


def one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put the columns of two single-row aggregates side by side.

    Both inputs hold exactly one row (global aggregates), so an equi-join
    on a constant key is bounded at one output row.
    """
    k = "__one_row_key"
    return left.withColumn(k, F.lit(1)).join(F.broadcast(right.withColumn(k, F.lit(1))), k).drop(k)
