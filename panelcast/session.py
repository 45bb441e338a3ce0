"""Session settings and the shared work folder.

Jobs that write tables (forecast versions, history loads, stream
checkpoints) put them under a folder the caller names.  When the caller
names none, they use a fresh folder below the cluster's shared
``spark.checkpoint.dir``, so that every executor and a restarted driver
see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# shuffle partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# The forecast stream keeps one aggregate per series for good; RocksDB keeps
# that state off the JVM heap, so it can outgrow executor memory.  Set it
# before a stream first starts: a checkpoint stays with its provider.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession, streaming: bool = False) -> None:
    """Set the runtime SQL options the jobs rely on."""
    for key, value in {**RECOMMENDED_CONF, **(STREAMING_CONF if streaming else {})}.items():
        spark.conf.set(key, value)


# Number of tasks to spread a log over before decoding it; unset for logs of many files.
DECODE_TASKS_CONF = "spark.panelcast.decodeTasks"


def decode_tasks(spark: SparkSession) -> int | None:
    """The number of decoding tasks set for this session, if any."""
    tasks = spark.conf.get(DECODE_TASKS_CONF, None)
    return int(tasks) if tasks else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Reads ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``).  Raises when neither is set, since
    a machine-local fallback would break on a cluster.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or pass a warehouse path"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/panelcast/{name}-{uuid.uuid4().hex}"


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    For results that several steps use, or that must not change with what they
    are made of.  Unlike ``checkpoint()`` this computes ``df`` only once.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
