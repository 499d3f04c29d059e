"""Scratch storage for intermediate results, kept in a shared folder to survive executor loss.

Scratch data is deleted when the application exits, or earlier by :func:`releasing_scratch`.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bookspark.errors import ConfigurationError
from bookspark.sources import files
from bookspark.sources.tables import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folder_lock = threading.Lock()
_app_folders: dict[str, str] = {}
_scoped_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
            sc.setCheckpointDir(configured_dir or _get_local_folder(sc.master))
        checkpoint_dir = sc.getCheckpointDir()
        if checkpoint_dir not in _app_folders:
            _app_folders[checkpoint_dir] = files.make_temporary_folder(
                spark, checkpoint_dir
            )
        return _app_folders[checkpoint_dir]


def _get_local_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise ConfigurationError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="bookspark-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit. The block must write its results elsewhere."""
    created_paths: list[str] = []
    token = _scoped_folders.set(created_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in created_paths:
            files.remove_temporary_folder(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet, so later scans benefit from column pruning."""
    return write_parquet(df, new_scratch_path(df.sparkSession, "stage"))


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame with a reliable checkpoint, which is faster than a write."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
