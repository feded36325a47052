"""SparkSession defaults and shared storage helpers for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # A daily run compiles several hundred stages, and streaming needs the same ones for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # These jobs add no session JARs. A single class loader lets sessions and tasks share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression doubles the number of JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Report tables are rebuilt by other sessions, so refresh their file listings on every query.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    time_zone: str = "UTC",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with project defaults. Cluster size, storage and credentials come from ``spark-submit``.

    ``time_zone`` determines the current date and time used to timestamp a load. Stored timestamps are timezone-naive,
    and query results do not depend on this setting.
    """
    builder = SparkSession.builder.appName("quotemill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_DEFAULTS, "spark.sql.session.timeZone": time_zone, **(settings or {})}
    ).getOrCreate()


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks across which a skewed key can usefully be distributed."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="quotemill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently so small jobs can use task slots left idle by large ones.

    Jobs inherit the caller's job group and tags. All jobs finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed from lineage."""
    # Let AQE coalesce partitions. Otherwise a small cached result keeps every shuffle partition, slowing later stages.
    with with_setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
