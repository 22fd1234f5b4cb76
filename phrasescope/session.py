"""Session-level helpers: where durable intermediate tables go, and how to write them.

Jobs that must cut lineage or publish a table write Parquet under the shared
folder named by ``spark.checkpoint.dir``. On a cluster that folder must be on
shared storage; it is read from the session and never invented there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output tables.

    Uses the context's checkpoint folder, else the ``spark.checkpoint.dir``
    setting. Only a local-mode session without either gets a fresh local
    folder; a cluster session without a setting falls back to a folder under
    the SQL warehouse, which is shared storage by definition.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        if sc.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="phrasescope-")
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            configured = warehouse.rstrip("/") + "/_phrasescope_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_table_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job's output table."""
    return f"{checkpoint_root(spark).rstrip('/')}/tables/{name}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a folder that must not exist yet, then read it back.

    The folder is never deleted or overwritten: each run of a job gets its own
    folder (see :func:`fresh_table_path`), so a rerun replaces the published
    result instead of adding rows to an earlier one.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path)


def durable(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by storing its rows in the shared folder.

    They are kept as Parquet, which takes a fraction of the space of an RDD checkpoint.
    """
    return write_table(df, fresh_table_path(df.sparkSession, "steps"))
