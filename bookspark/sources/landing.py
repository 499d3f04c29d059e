"""Read a landing folder of CSV files line by line, so that files of any size are splittable."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookspark.operators.lookup import Lookup
from bookspark.sources.files import require_input
from bookspark.sources.scratch import checkpoint_table, materialize

CSV_FILE_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}


def read_landing_folder(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return file metadata and records for a folder's CSV files; ``file_id`` is a path hash.

    File rows have ``file_name``, ``delivered_at``, ``header_line`` and ``record_count``. Record
    rows have the file's ``header_line``, the raw ``line``, and ``record_no``, which numbers the
    non-empty data lines from 1.
    """
    require_input(spark, folder)
    file_id = F.xxhash64("_metadata.file_path").alias("file_id")
    # The generated ids are consecutive within a split. Materialize them so they stay stable.
    lines_df = materialize(
        spark.read.text(folder, **CSV_FILE_OPTIONS)
        .filter("value != ''")
        .select(
            file_id,
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    file_window = Window.partitionBy("file_id").orderBy("split")
    splits_df = checkpoint_table(
        lines_df.groupBy("file_id", "split")
        .agg(
            F.count("*").alias("lines"),
            F.min(F.struct("serial", "line")).alias("first"),
        )
        .select(
            "file_id",
            "split",
            "lines",
            F.first("first.line").over(file_window).alias("header_line"),
            (
                F.sum("lines").over(file_window)
                - F.col("lines")
                - F.col("first.serial")
            ).alias("shift"),
        )
    )
    records_df = (
        Lookup(splits_df, ["file_id", "split"])
        .attach(lines_df, "serial")
        .selectExpr(
            "file_id", "int(serial + shift) AS record_no", "header_line", "line"
        )
        .filter("record_no > 0")
    )
    line_counts_df = splits_df.groupBy("file_id", "header_line").agg(
        F.sum("lines").alias("lines")
    )
    listing_df = spark.read.load(folder, "binaryFile", **CSV_FILE_OPTIONS).select(
        file_id,
        F.col("path").alias("file_name"),
        F.col("modificationTime").alias("delivered_at"),
    )
    record_count = F.zeroifnull(F.col("lines") - 1)
    files_df = listing_df.join(line_counts_df, "file_id", "left").withColumn(
        "record_count", record_count
    )
    return files_df.drop("lines"), records_df
