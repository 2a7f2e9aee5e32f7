"""Session settings and the shared work area used for persisted tables."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.tessera.workDir"

# Settings the jobs are tuned for; applied by ``build_session`` and by
# ``apply_defaults`` only where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state on disk, as it may outgrow an executor's memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A count of the state's rows, only shown in metrics, would look up every row once more as it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int | None = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Pass ``master=None`` and ``shuffle_partitions=None`` under spark-submit,
    so the cluster's own master and sizing apply."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the recommended SQL settings that the session has not set itself."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so that persisted tables survive the loss of an executor")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables a job writes: ``spark.tessera.workDir`` if set,
    else a ``tessera`` folder beside the checkpoints."""
    base = spark.conf.get(WORK_DIR_CONF, None) or f"{checkpoint_root(spark)}/tessera"
    return "/".join([base.rstrip("/"), *parts])


def new_dir(spark: SparkSession, name: str) -> str:
    """A folder of the work area that no other call uses, so that an earlier
    result stays readable."""
    return work_dir(spark, name, uuid.uuid4().hex)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on executors can open the path.
    Other schemes raise an error: a plain open() would write beside them."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path or re.match(r"[a-z][a-z0-9+.-]*:/", path, re.I):
        raise ValueError(f"workbooks need a mounted folder, not {path}")
    return path
