"""Spark session setup and concurrent execution of independent Spark actions."""

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED_BATCH_BYTES = str(2**31 - 1)

# Each Arrow batch sent to Python exists as several copies, all in off-heap memory.
SMALL_ARROW_BATCH_SETTINGS = {_ARROW_BATCH_BYTES_KEY: str(4 << 20)}
# Larger batches of blocks are summed faster, but transfer from the JVM slows sharply at about 8 MB and above.
_LARGE_ROW_SETTINGS = {
    _ARROW_BATCH_BYTES_KEY: str(7 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "16",
}

# Spark does not collapse a projection if the next uses one of its expressions twice, so each copies the whole row.
# With over a hundred columns, those copies cost far more than evaluating the expressions.
COLLAPSE_PROJECT_SETTINGS = {"spark.sql.optimizer.collapseProjectAlwaysInline": "true"}

# Tuning for wide tables; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile longer methods, which projections of 100 columns easily produce.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **SMALL_ARROW_BATCH_SETTINGS,
}

# Per-session count of the active contexts that use each temporary setting.
_ref_counts: WeakKeyDictionary[SparkSession, Counter] = WeakKeyDictionary()
_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("wardlens").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the context, skipping any that the user has already set.

    Settings are reference-counted: if contexts overlap across threads, a setting is unset when the last one exits.
    """
    with _ref_counts_lock:
        session_ref_counts = _ref_counts.setdefault(spark, Counter())
        managed_keys = [
            key
            for key in settings
            if session_ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
        session_ref_counts.update(managed_keys)
    try:
        yield
    finally:
        with _ref_counts_lock:
            session_ref_counts.subtract(managed_keys)
            for key in managed_keys:
                if not session_ref_counts[key]:
                    spark.conf.unset(key)


def clone_session_for_small_rows(spark: SparkSession) -> SparkSession:
    """Clone the session, limiting the Arrow batches sent to Python by row count only.

    With a byte limit, Spark checks the batch size after every row, which costs far more than copying a small row.
    """
    return _clone_session(spark, {_ARROW_BATCH_BYTES_KEY: _UNLIMITED_BATCH_BYTES})


def clone_session_for_large_rows(spark: SparkSession) -> SparkSession:
    """Clone the session, sizing Parquet and Arrow batches to hold a few rows of many kilobytes each."""
    return _clone_session(spark, _LARGE_ROW_SETTINGS)


def _clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    clone = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - clone.conf.getAll.items():
        clone.conf.set(key, value)
    return clone


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def compute_task_count(
    spark: SparkSession, num_rows: int, min_rows: float, max_rows: float
) -> int:
    """Return a task count that keeps the cluster busy, targeting ``min_rows`` to ``max_rows`` rows per task."""
    return max(
        math.ceil(num_rows / max_rows),
        min(spark.sparkContext.defaultParallelism, int(num_rows / min_rows)),
        1,
    )
