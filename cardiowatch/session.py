"""Session helpers: shared working folders and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, job outputs and lineage cuts live below it, so they
    survive the loss of any executor.  The setting is read from the session;
    when it is unset the folder below the SQL warehouse is used, which is a
    shared file system on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_cardiowatch"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job (stream checkpoint, sink, artifact)."""
    return f"{checkpoint_root(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder below the checkpoint root and read it back.

    Cuts lineage: later passes read the written rows instead of recomputing
    them, and every pass sees exactly the same rows (also after a lost
    executor, since the files live on shared storage).
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


