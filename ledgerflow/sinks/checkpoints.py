"""Reliable checkpoints that cut the lineage of reused intermediate tables.

A job that reads one derived table several times (the current state under
three silver builders, the sales lines under the fact and the calendar)
materialises it once in the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``. The folder is read from the session; only a session on
a single machine may name none, and then the SQL warehouse directory serves. Checkpoints are reliable, so a lost executor does not
lose them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines of the session can write to and read.

    A cluster has to name it, since a default folder would lie on each machine's own disk.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return (named or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{shared_folder(spark)}/ledgerflow-{uuid.uuid4().hex[:8]}")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    A written columnar table is cheaper to produce and to scan than an RDD
    checkpoint of serialised rows, and later reads get column pruning and
    filter pushdown. Each call writes a new folder, so nothing is overwritten.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/t-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
