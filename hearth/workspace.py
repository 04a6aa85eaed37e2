"""Where jobs write their tables, models and streaming checkpoints.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver can reach
them. Each run writes into a fresh, uniquely named folder, so no job ever has
to delete or overwrite anything it did not create itself.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, or the warehouse where that is unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``Dataset.checkpoint`` and model checkpointing use the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/hearth/rdd-checkpoints")


def run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; never reused."""
    return f"{shared_root(spark)}/hearth/runs/{job}/{run_id()}"


def stable_dir(spark: SparkSession, name: str) -> str:
    """A folder that persists across runs (incremental tables, load logs)."""
    return f"{shared_root(spark)}/hearth/state/{name}"
