"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# coalesces partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming dedup state holds every stored match key: keep it in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "touchline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from spark.checkpoint.dir.

    On a cluster the folder is named by the session's checkpoint directory. A
    local session without one (tests, a laptop) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def shuffle_partitions(spark: SparkSession, default: int = 200) -> int:
    """The session's shuffle partition count as an integer."""
    value = spark.conf.get("spark.sql.shuffle.partitions", str(default))
    try:
        return max(1, int(value))
    except ValueError:
        return default


@contextmanager
def state_partitions(spark: SparkSession):
    """Streaming queries started within this block split their state into as many parts as tasks run at once.

    Every micro-batch opens and saves all parts, however few lines it has, so the shuffle partitions
    meant for whole tables would take most of its time. A query keeps the number of its first start.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


#: Where `materialize` writes, if not straight into the work folder.
_stages: ContextVar[str | None] = ContextVar("stages", default=None)


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, so that files are handled where Spark sees them."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@contextmanager
def temporary_stages(spark: SparkSession):
    """Tables that `materialize` writes within this block are deleted at its end, also after an error."""
    folder = f"{work_dir(spark).rstrip('/')}/stages-{uuid.uuid4().hex[:12]}"
    outer = _stages.set(folder)
    try:
        yield
    finally:
        _stages.reset(outer)
        path, fs = hadoop_path(spark, folder)
        fs.delete(path, True)


def materialize(df, name: str = "stage", reader: SparkSession | None = None):
    """Write `df` as Parquet under the shared work folder and return the table read back.

    This cuts the lineage like a checkpoint, but computes the input once (an
    eager DataFrame checkpoint runs it twice: once to count, once to write) and
    stores it columnar, so later reads prune columns. The table belongs to the
    session `reader`, by default that of `df`.
    """
    spark = df.sparkSession
    folder = _stages.get() or work_dir(spark)
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return (reader or spark).read.parquet(path)
