"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Unlike cached blocks, these files outlive any executor. Each application works in a subfolder of its own,
which goes when the application ends.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from caskwork.storage import files

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)
_materialized: WeakKeyDictionary[DataFrame, files.OwnedFolder] = WeakKeyDictionary()
# Per-session stack of previous values, one per active write. The last write to finish restores the original value.
_previous_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_cleanup_lock = threading.Lock()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in this application's scratch folder."""
    return files.unique_path(_get_scratch_prefix(spark, label))


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written within the context on exit, so that a job can run indefinitely."""
    with files.temporary_folder(
        spark, f"{_get_application_folder(spark)}/step-"
    ) as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and return it as a Parquet scan.

    This truncates the lineage, lets several consumers reuse the result, and gives the optimizer its actual size.
    The job's shuffle files are no longer needed afterwards, so they are cleaned up immediately.
    """
    spark = df.sparkSession
    folder = files.OwnedFolder(spark, _get_scratch_prefix(spark, label))
    with _releasing_shuffle_files(spark):
        df.write.parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized[materialized_df] = folder
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _materialized.pop(df).remove()


@contextmanager
def _releasing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                SHUFFLE_CLEANUP_SETTING, _previous_cleanup_settings[spark].pop()
            )


def _get_scratch_prefix(spark: SparkSession, label: str) -> str:
    return f"{_step_folder.get() or _get_application_folder(spark)}/{label}-"


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark).rstrip("/")
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        _application_folders[key] = files.create_application_folder(
            spark, f"{shared_folder}/caskwork-"
        )
    return _application_folders[key]


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
