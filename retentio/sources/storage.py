"""Where jobs keep intermediate and output tables.

On a cluster, intermediate tables must live on storage every executor can
reach. The session names that place in ``spark.checkpoint.dir``; it is read
from the session and only set here when the session leaves it unset.
Written reports go to ``spark.retentio.output.dir`` when set, else to a
folder beside the checkpoints.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.retentio.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str):
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering it with Spark."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = _conf(spark, CHECKPOINT_DIR_CONF) or _fallback_root(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def _fallback_root(spark: SparkSession) -> str:
    """Where checkpoints go when the session names no folder.

    That is the cluster's default file system where it is a shared one. Else it
    is the warehouse, which is right for a single machine only.
    """
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    default = hadoop.get("fs.defaultFS") or "file:///"
    if not default.startswith("file:"):
        return f"{default.rstrip('/')}/tmp/retentio-checkpoints"
    return os.path.join(_conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse", "_retentio_checkpoints")


def output_root(spark: SparkSession) -> str:
    """Folder under which report jobs write their tables."""
    configured = _conf(spark, OUTPUT_DIR_CONF)
    if configured:
        return configured
    base = _conf(spark, CHECKPOINT_DIR_CONF) or checkpoint_root(spark)
    return os.path.join(base, "retentio-output")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, so runs cannot clash."""
    return os.path.join(output_root(spark), job, f"run-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` on the shared checkpoint folder and return it.

    Used where one intermediate table feeds several outputs, so that it is
    computed once and a lost executor re-reads it instead of recomputing
    the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Unlike :func:`cut_lineage`, readers keep column pruning and filters. A step
    that is read more than once is computed once, and a lost executor costs only
    its own tasks. The folder goes when the Spark application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
