"""Session settings the jobs rely on, and the shared folder for job state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

#: Folders made for local sessions without a checkpoint folder, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings that results depend on.

    Timestamps are shown in UTC; adaptive execution re-plans shuffles from
    their measured sizes, coalescing small partitions and splitting skewed
    ones.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def bound_batches(spark: SparkSession) -> None:
    """Send rows to Python a few megabytes at a time, unless the session has a size of its own.

    Spark's own limit is ten thousand rows; whole texts then fill tens of
    megabytes, held several times over by the executor and by each worker.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, "2m")


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, saved models and job state.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset, as
    in a local test session, a fresh folder is made and kept for the session's
    application (the setting itself cannot change while Spark runs).
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        application = spark.conf.get("spark.app.id", "")
        root = _LOCAL_ROOTS.get(application) or tempfile.mkdtemp(prefix="edgelytics-")
        _LOCAL_ROOTS[application] = root
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        # Spark Connect sessions have no SparkContext; the setting suffices.
        pass
    return root


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared state folder."""
    return os.path.join(state_root(spark), *parts)


def fresh_state_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared state folder for one run."""
    return state_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows that several passes need to the shared state folder and read them back.

    Nothing stays in the session's cache, where a later job on the same input
    path would find these rows instead of the path's newer files.
    """
    path = fresh_state_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
