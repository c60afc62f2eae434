"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wardlens.session import SMALL_ARROW_BATCH_SETTINGS, temporary_settings
from wardlens.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A materialized table's shuffle files are never read again, so their cleanup need not wait for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_setup_lock = threading.Lock()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_job_materializations: ContextVar[list[DataFrame]] = ContextVar("made_by_job")


def get_app_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not checkpoint_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            if not checkpoint_dir:
                checkpoint_dir = f"file://{tempfile.mkdtemp(prefix='wardlens-')}"
                files.remove_at_exit(spark, checkpoint_dir)
            sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's scratch directory."""
    return f"{get_app_scratch_dir(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow table, truncating its lineage and preserving its partitioning."""
    get_app_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Materialize a table as Parquet, so that reads can be pruned and the planner knows its size.

    The files remain until :func:`drop_materialized` is called or the application exits. They are read back in
    ``read_session``, which defaults to the DataFrame's own session.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    with temporary_settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS | SMALL_ARROW_BATCH_SETTINGS
    ):
        # Fail if the path exists, so that cleanup only ever deletes a directory created here.
        df.write.parquet(path, mode="errorifexists")
    files.remove_at_exit(spark, path)
    materialized_df = (read_session or spark).read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _job_materializations.get([]).append(materialized_df)
    return materialized_df


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """:func:`materialize` a table and return it with its size on disk in bytes."""
    materialized_df = materialize(df)
    return (
        materialized_df,
        files.get_path_stats(
            df.sparkSession, _materialized_paths[materialized_df]
        ).bytes,
    )


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        files.remove(df.sparkSession, _materialized_paths.pop(df))


def releasing_scratch[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to clean up on return: :func:`drop_materialized` its tables that the result does not read."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        materialized_dfs = []
        token = _job_materializations.set(materialized_dfs)
        try:
            result = job(*args, **kwargs)
        finally:
            _job_materializations.reset(token)
        input_dirs = {uri.split("/")[-2] for uri in result.inputFiles()}
        drop_materialized(
            *[
                df
                for df in materialized_dfs
                if df in _materialized_paths
                and _materialized_paths[df].split("/")[-1] not in input_dirs
            ]
        )
        return result

    return wrapper
