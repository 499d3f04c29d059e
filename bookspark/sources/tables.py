"""Parquet table I/O. A table named ``t`` is stored at ``<folder>/t.parquet``."""

import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookspark.errors import ConfigurationError
from bookspark.functions.dates import parse_stored_date
from bookspark.schema import BOOKING_TYPES, to_ddl
from bookspark.session import run_concurrently
from bookspark.sources import files
from bookspark.sources.files import require_input

# Override cluster defaults: always overwrite all partitions and write a _SUCCESS marker.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a named table, which may be a single file or a folder of part files."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, raising ``MissingInputError`` if it does not exist."""
    require_input(spark, path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a named table from a folder."""
    return read_parquet(spark, table_path(folder, name))


def read_bookings(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned bookings, converting both date columns from their stored type to ``date``."""
    df = read_parquet(spark, path)
    date_exprs = {
        name: parse_stored_date(F.col(name), data_type)
        for name, data_type in df.dtypes
        if BOOKING_TYPES.get(name) == "date" and data_type != "date"
    }
    return df.withColumns(date_exprs) if date_exprs else df


def stream_parquet(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a Parquet file or a growing folder of Parquet files as a stream with a fixed schema."""
    require_input(spark, path)
    folder, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(to_ddl(column_types)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a literal path to be a folder, but a glob can also match a file.
    return reader.parquet(f"{folder}{separator}{{{name}}}")


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite a Parquet table and return it as read back from storage.

    Overwriting deletes the existing data first, so a DataFrame that reads ``path`` is rejected.
    """
    if _reads_from(rows, path):
        raise ConfigurationError(
            f"{path} is an input of this job; choose another output folder"
        )
    spark = rows.sparkSession
    rows.write.mode("overwrite").options(**WRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    if partition_by and not files.exists(spark, f"{path}/*=*"):
        # An empty partitioned write produces no data files, so add one to preserve the schema.
        spark.createDataFrame([], rows.schema).coalesce(1).write.mode("append").parquet(
            path
        )
    return spark.read.schema(rows.schema).parquet(path)


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite a named table in a folder and return it as read back from storage."""
    return write_parquet(rows, table_path(folder, name), partition_by)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return each as read back from storage."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, folder, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder whose contents are moved into ``folder`` if the block succeeds.

    ``folder`` is unchanged until then, so a job can read the tables it replaces and validate its
    output before publishing. Replaced tables are archived in ``<folder>/_replaced``. All of them
    are moved out before any new table is moved in, so an interruption never mixes versions.
    """
    version = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex}"
    staging_folder = f"{folder}/_draft-{version}"
    try:
        yield staging_folder
        names = [
            path.rpartition("/")[2]
            for path in files.glob_paths(spark, f"{staging_folder}/*")
        ]
        for name in names:
            if files.exists(spark, f"{folder}/{name}"):
                files.rename(
                    spark, f"{folder}/{name}", f"{folder}/_replaced/{version}/{name}"
                )
        for name in names:
            files.rename(spark, f"{staging_folder}/{name}", f"{folder}/{name}")
    finally:
        files.remove_temporary_folder(spark, staging_folder)


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Stage, publish and read back tables, which may be derived from the ones they replace."""
    spark = next(iter(tables.values())).sparkSession
    with publishing(spark, folder) as staging_folder:
        write_tables(tables, staging_folder)
    return {
        name: spark.read.schema(df.schema).parquet(table_path(folder, name))
        for name, df in tables.items()
    }


def read_row_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return each table's ``name`` and ``row_count``, reading only the Parquet footers."""
    count_dfs = [
        spark.read.schema(StructType())
        .parquet(path)
        .agg(F.lit(name).alias("name"), F.count("*").alias("row_count"))
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def _reads_from(rows: DataFrame, path: str) -> bool:
    if not files.exists(rows.sparkSession, path):
        return False
    table_prefix = files.qualify_path(rows.sparkSession, path) + "/"
    input_paths = (unquote(uri).replace(":///", ":/", 1) for uri in rows.inputFiles())
    return any(f"{input_path}/".startswith(table_prefix) for input_path in input_paths)
