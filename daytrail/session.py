"""Spark session configuration, shared scratch space, and helpers for caching, checkpointing and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These can only be set before a session starts. Recording each expression's call site slows planning down.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One refresh or micro-batch exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Required for correct results. These are the only settings ever overridden in a caller's session.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Tuning defaults that ``build_session`` applies unless they are already set.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Spark's size estimates shrink with every explode, so auto-broadcast only on AQE runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Split a skewed join partition at twice the median size instead of the default five times.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

# Additional tuning defaults for local mode.
LOCAL_SETTINGS = {
    # Opening a file per day partition dominates small writes, so spread even small datasets across several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # With few cores, a skewed day or key causes stragglers well below the size thresholds that suit a cluster.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    # Listing six months of day partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "192",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("daytrail").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for name, value in (
        PREFERRED_SETTINGS | LOCAL_SETTINGS if _is_local(spark) else PREFERRED_SETTINGS
    ).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return configure_session(spark)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` to an existing session without changing its tuning."""
    _set_active_session(spark)
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="daytrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/daytrail/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame, fill: bool = True) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a block that runs several actions on it.

    The cache is populated eagerly, since concurrent actions would otherwise each recompute the DataFrame. Pass
    ``fill=False`` if the block's first action runs on its own.
    """
    df.persist()
    try:
        if fill:
            df.count()
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], at_once: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    If one fails, pending actions are cancelled and its exception is raised after the running ones finish.
    """

    def run_action(action: Callable[[], T]) -> T:
        _set_active_session(spark)
        return action()

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _set_active_session(spark: SparkSession) -> None:
    """Set this thread's active session. Without one, Spark plans partly with default settings, causing cache misses."""
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
