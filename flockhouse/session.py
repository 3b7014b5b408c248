"""Helpers for Spark session configuration, shared scratch storage and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_WORKERS = 6

# Results never depend on these settings, so the library also works with an externally created session.
RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by compressed bytes, but attendance and check-in records expand 10-30x when sorted.
SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
# A task that writes to more partitions than this falls back to sorting its remaining rows.
OPEN_FILES_PER_TASK = 32


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("flockhouse").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flockhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/flockhouse/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared directory, where it survives executor loss, and read it back.

    Unlike a checkpoint, a written table gives the optimizer accurate size statistics. Size estimates multiply at
    every join, so they would be meaningless after a few loop iterations.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def clone_session_with_config(
    spark: SparkSession, key: str, value: str
) -> SparkSession:
    """Clone the session and override one config value. Jobs on the original session are unaffected."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(key, value)
    return cloned_session


def small_task_config(spark: SparkSession) -> dict[str, str]:
    """Return config that caps task input size for large fact tables, keeping values that are already lower."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        key: str(min(parse_bytes(spark.conf.get(key)), max_bytes))
        for key, max_bytes in SMALL_TASK_BYTES.items()
    }


def small_task_session(spark: SparkSession) -> SparkSession:
    """Clone the session and apply `small_task_config`."""
    first, *rest = small_task_config(spark).items()
    cloned_session = clone_session_with_config(spark, *first)
    for key, value in rest:
        cloned_session.conf.set(key, value)
    return cloned_session


def unsorted_write_session(spark: SparkSession) -> SparkSession:
    """Clone the session so write tasks keep one file open per output partition instead of sorting all their rows.

    Suited to data already shuffled by output partition: the larger the table, the fewer partitions each task writes.
    """
    return clone_session_with_config(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES_PER_TASK)
    )


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Return `df` bound to another session in the same Spark application."""
    view = f"moving_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a config value. Concurrent jobs also see the override, so it must not affect results."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `small_task_config`, including to scans of existing DataFrames."""
    with ExitStack() as stack:
        for key, value in small_task_config(spark).items():
            stack.enter_context(temporary_setting(spark, key, value))
        yield


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], workers: int = DEFAULT_WORKERS
) -> list[Any]:
    """Run independent actions concurrently, so small Spark jobs can use capacity left idle by large ones.

    Actions start in order. After a failure, pending actions are skipped and the error is raised once the running
    actions have finished.
    """
    failed = threading.Event()

    def run_action(action: Callable[[], Any]) -> Any:
        if failed.is_set():
            return None
        try:
            return action()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(workers) as pool:
        # Wrap each action separately, because each wrapper holds a single copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
    return [future.result() for future in futures]
