"""Where jobs keep what they write: the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a shared folder every executor can
reach; jobs that materialise state (the warehouse tables, checkpoints that cut
long lineages) write below it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``checkpoint()`` at the session's checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
