"""Session-level helpers: where shared intermediate data may be written.

Intermediate tables (checkpoints, streaming progress, staging copies) must live
in storage every executor shares. The cluster names that folder in
``spark.checkpoint.dir``; when a session leaves it unset (a local test), the
helpers fall back to a folder inside the session's warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set from the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder of the session."""
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return "/".join([base.rstrip("/"), *parts])


def run_scoped_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under the shared folder, unique to this call."""
    return shared_path(spark, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """A fresh path under the shared folder for data that only the job itself reads; it is removed after the block."""
    path = run_scoped_path(spark, prefix)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a frame to the shared checkpoint folder and read it back.

    Used where a plan would otherwise be recomputed many times (iterative
    training) or where a job must read and then replace the same table.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
