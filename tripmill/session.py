"""Spark session setup and helpers for caching and materializing intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import Any
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripmill.sources.folders import TemporaryFolder

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)
_step_folders_by_df: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("tripmill").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the cluster's shared folder, ``spark.checkpoint.dir``.

    All such paths lie in one folder that this application makes for itself and that goes when the application ends.
    """
    return f"{_get_scratch_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _get_scratch_folder(spark: SparkSession) -> str:
    return _get_app_folder(spark.sparkContext, _get_shared_folder(spark))


@cache
def _get_app_folder(context: SparkContext, shared: str) -> str:
    folder = TemporaryFolder(context, shared, "tripmill")
    folder.remove_at_exit()
    return folder.uri


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    This truncates the lineage, and the result survives executor loss. Spark also gets accurate size statistics, so
    it broadcasts the result in a join only if it is small, and can otherwise split skewed keys on the other side.
    """
    return _written(frame, _step_folder.get())


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _step_folders_by_df.pop(df, None):
            folder.remove()


@contextmanager
def short_lived_steps(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete everything ``materialize`` wrote in the block, so long-running jobs do not accumulate files.

    Yields a function for materializing results that must outlive the block.
    """
    folder = TemporaryFolder(spark.sparkContext, _get_scratch_folder(spark), "steps")
    outer = _step_folder.get()
    token = _step_folder.set(folder.uri)
    try:
        yield partial(_written, parent=outer)
    finally:
        _step_folder.reset(token)
        folder.remove()


def _written(frame: DataFrame, parent: str | None) -> DataFrame:
    spark = frame.sparkSession
    folder = TemporaryFolder(
        spark.sparkContext, parent or _get_scratch_folder(spark), "step"
    )
    frame.write.parquet(f"{folder.uri}/rows")
    result = spark.read.schema(frame.schema).parquet(f"{folder.uri}/rows")
    _step_folders_by_df[result] = folder
    return result


def release_native_memory(spark: SparkSession) -> None:
    """Make the driver JVM return freed native memory to the OS, like ``jcmd System.trim_native_heap``.

    Over many Spark jobs the C allocator retains hundreds of megabytes that the JVM no longer uses, and they count
    against the container's memory limit. This is a no-op on JVMs that do not support the command.
    """
    jvm = spark.sparkContext._jvm
    invoke_args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # Use reflection: Py4J resolves methods on the concrete class, and here only the interface is public.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a block. Partitions lost with an executor are recomputed from source."""
    frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a short block, then restore the previous values."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` as overrides. Files read through the clone use its input split settings."""
    clone = spark.newSession()
    for key, value in dict(
        spark.conf.getAll.items() - clone.conf.getAll.items(), **settings
    ).items():
        if clone.conf.isModifiable(key) or not key.startswith("spark."):
            clone.conf.set(key, value)
    return clone


def rebind_to_session(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session of the same application to ``spark``."""
    view_name = f"moved_{uuid.uuid4().hex}"
    frame.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that make parallel file listing use one task per slot instead of one task per file."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones use the task slots that large ones leave idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
