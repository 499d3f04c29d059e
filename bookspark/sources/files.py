"""File operations not covered by Spark's readers and writers, for any Hadoop file system."""

import hashlib
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

from bookspark.errors import MissingInputError


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists or, as a glob pattern, has any matches."""
    return bool(glob_paths(spark, path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths resolve to the same location."""
    return qualify_path(spark, path) == qualify_path(spark, other_path)


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` if an input path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Input does not exist: {path}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent}/bookspark-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only for folders the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a progress marker."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode("utf-8")


def write_text(
    spark: SparkSession, path: str, text: str, part_paths: Iterable[str] = ()
) -> None:
    """Create or overwrite a file with UTF-8 text, then append the bytes of ``part_paths``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as output_stream:
        output_stream.write(text.encode("utf-8"))
        for part_path in part_paths:
            part_fs, part_hadoop_path = _get_filesystem_and_path(spark, part_path)
            with closing(part_fs.open(part_hadoop_path)) as input_stream:
                input_stream.transferTo(output_stream)


def compute_fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a hash that changes when data files under the paths are added, removed or modified."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    summary_df = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return hashlib.sha256(repr(tuple(summary_df.first())).encode()).hexdigest()
