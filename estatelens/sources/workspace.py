"""Shared working storage for jobs that write tables or cut lineage.

Jobs write only below the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system, so data survives the loss of any executor). The
setting is read from the session; on a cluster a job never picks a
machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). A session in local mode that names none gets a
    fresh temporary folder, since all its executors share this machine; on
    a cluster a missing setting is an error rather than a guess.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="estatelens-"))
        else:
            raise RuntimeError(
                "estatelens needs shared working storage: set spark.checkpoint.dir "
                "(or SparkContext.setCheckpointDir) to a folder every executor can reach"
            )
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/estatelens/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialise ``df`` once as a Parquet table in the shared checkpoint
    folder and return it read back.

    Used where a result is read more than once: the work upstream runs once
    (an RDD checkpoint would compute it a second time to write it), a lost
    executor is recovered from the stored files rather than recomputed, and
    later readers get column pruning and filter pushdown on the stored copy.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold a setting of the session for the jobs that run meanwhile."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)
