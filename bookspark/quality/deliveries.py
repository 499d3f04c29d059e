"""Parse delivered CSV files, given as one row per file with the full text in ``content``.

Each file has its own header, so fields are mapped to columns by name for each file.
Records are repartitioned in chunks before parsing, so a large file is spread across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookspark.functions.dates import utc_day
from bookspark.functions.numbers import constant_array
from bookspark.functions.text import (
    split_csv_fields,
    split_csv_lines,
    null_if_token,
    parse_value,
    unquote,
)
from bookspark.operators.lookup import Lookup
from bookspark.quality.checks import ID_NAME_PATTERN
from bookspark.schema import EXPECTED_COLUMNS, EXPORT_COLUMNS, EXPORT_TYPES

ACCEPTED, QUARANTINED = "accepted", "quarantined"
RECORDS_PER_CHUNK = 1000


def describe_files(files_df: DataFrame) -> DataFrame:
    """Return each file's metadata and header validation results, dropping ``content``."""
    counted_df = _split_files(files_df).withColumn(
        "record_count", F.size("records").cast("bigint")
    )
    return _compare_headers(counted_df.drop("records"))


def describe_headers(files_df: DataFrame) -> DataFrame:
    """Like ``describe_files``, for files given as a ``header_line`` and a ``record_count``."""
    headers_df = files_df.withColumn("header", _parse_header(F.col("header_line")))
    return _compare_headers(headers_df.drop("header_line"))


def parse_records(files_df: DataFrame) -> DataFrame:
    """Parse files that have all expected columns into typed records with an ``outcome``.

    Quarantined records have a ``reason`` and keep their raw ``line``; both are null otherwise.
    """
    layouts_df = _split_files(files_df).withColumn("places", _export_column_positions())
    is_loadable = (F.size(_missing_column_names()) == 0) & (F.size("records") > 0)
    return _cast_records(_explode_records(layouts_df, is_loadable, "places"))


def parse_lines(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Like ``parse_records``, for records given as a ``line`` and their file's ``header_line``."""
    layouts_df = (
        files_df.select("header_line")
        .distinct()
        .withColumn("header", _parse_header(F.col("header_line")))
        .filter(F.size(_missing_column_names()) == 0)
        .select(
            "header_line",
            _export_column_positions().alias("places"),
            F.size("header").alias("width"),
        )
    )
    loadable_df = (
        Lookup(layouts_df, ["header_line"])
        .attach(records_df, "record_no")
        .dropna(subset="width")
    )
    return _cast_records(
        loadable_df.withColumn("fields", split_csv_fields(F.col("line")))
    )


def get_accepted_records(records_df: DataFrame) -> DataFrame:
    """Return the accepted records as typed booking rows."""
    accepted_df = records_df.filter(F.col("outcome") == ACCEPTED)
    return accepted_df.select("file_id", "record_no", *EXPORT_COLUMNS)


def get_quarantined_records(records_df: DataFrame) -> DataFrame:
    """Return the malformed records with their file ID, record number, reason and raw line."""
    quarantined_df = records_df.filter(F.col("outcome") == QUARANTINED)
    return quarantined_df.select("file_id", "record_no", "reason", "line")


def get_rejected_files(file_metadata_df: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with the rejection reason."""
    reason = F.when(F.col("column_count") == 0, "no header").otherwise(
        F.concat(F.lit("missing columns: "), "missing_columns")
    )
    rejected_df = file_metadata_df.filter(~F.col("is_valid"))
    return rejected_df.select(
        "file_id", "file_name", "record_count", reason.alias("reason")
    )


def summarize_daily_deliveries(
    file_metadata_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Count total and rejected files, and accepted and quarantined records, per UTC delivery date."""
    quarantine_counts_df = quarantined_df.groupBy("file_id").agg(
        F.count("*").alias("bad")
    )
    quarantined_count = F.zeroifnull("bad")
    loadable_count = F.when(F.col("is_valid"), F.col("record_count")).otherwise(0)
    return (
        file_metadata_df.join(quarantine_counts_df, "file_id", "left")
        .groupBy(utc_day(F.col("delivered_at")).alias("delivery_date"))
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(~F.col("is_valid")).alias("rejected_file_count"),
            F.sum(loadable_count - quarantined_count).alias("accepted_count"),
            F.sum(quarantined_count).alias("quarantined_count"),
        )
    )


def find_id_candidates(files_df: DataFrame) -> DataFrame:
    """Find each file's columns with ID-like names and check whether their values are unique.

    Only records whose field count matches the header are counted. All null tokens count as one value.
    """
    columns = F.transform(
        "header",
        lambda name, place: F.struct(name.alias("column_name"), place.alias("place")),
    )
    layouts_df = _split_files(files_df).withColumn(
        "candidates",
        F.filter(columns, lambda column: column.column_name.rlike(ID_NAME_PATTERN)),
    )
    value_counts_df = (
        _explode_records(layouts_df, F.size("candidates") > 0, "candidates")
        .select("file_id", "fields", "width", F.inline("candidates"))
        .groupBy("file_id", "column_name", _get_field_text(F.col("place")))
        .agg(F.count_if(F.size("fields") == F.col("width")).alias("records"))
    )
    counts_df = value_counts_df.groupBy("file_id", "column_name").agg(
        F.sum("records").alias("record_count"),
        F.count_if(F.col("records") > 0).alias("distinct_count"),
    )
    is_unique = F.col("record_count") == F.col("distinct_count")
    return counts_df.select(
        "*",
        is_unique.alias("is_unique"),
        F.bool_or(is_unique)
        .over(Window.partitionBy("file_id"))
        .alias("has_clear_unique_id"),
    )


def _split_files(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header`` (column names) and ``records`` (data lines)."""
    lines_df = files_df.withColumn("lines", split_csv_lines(F.col("content"))).drop(
        "content"
    )
    header = _parse_header(F.get("lines", 0))
    records = F.slice("lines", 2, F.size("lines"))
    return lines_df.withColumns({"header": header, "records": records}).drop("lines")


def _parse_header(line: Column) -> Column:
    return F.coalesce(
        F.transform(split_csv_fields(line), unquote), constant_array([], "string")
    )


def _compare_headers(files_df: DataFrame) -> DataFrame:
    extra_columns = F.filter(
        "header", lambda name: ~F.array_contains(_expected_column_names(), name)
    )
    return files_df.select(
        *(name for name in files_df.columns if name not in ("header", "record_count")),
        F.size("header").alias("column_count"),
        "record_count",
        F.array_join(_missing_column_names(), "|").alias("missing_columns"),
        F.array_join(extra_columns, "|").alias("extra_columns"),
        (F.col("record_count") == 0).alias("is_empty"),
        (F.size(_missing_column_names()) == 0).alias("is_valid"),
    )


def _export_column_positions() -> Column:
    """Return the zero-based index of each export column in ``header``, or -1 if it is missing."""
    return F.transform(
        constant_array(EXPORT_COLUMNS, "string"),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )


def _cast_records(records_df: DataFrame) -> DataFrame:
    raw_values_df = records_df.withColumn(
        "texts", F.transform("places", _get_field_text)
    )
    typed_df = raw_values_df.withColumns(
        {
            name: parse_value(F.col("texts")[index], data_type)
            for index, (name, data_type) in enumerate(EXPORT_TYPES.items())
        }
    )
    is_malformed = F.col("reason").isNotNull()
    record = F.struct(
        *EXPORT_COLUMNS,
        "reason",
        F.when(is_malformed, F.col("line")).alias("line"),
        F.when(is_malformed, QUARANTINED).otherwise(ACCEPTED).alias("outcome"),
    )
    validated_df = typed_df.withColumn("reason", _quarantine_reason())
    # The generator blocks predicate pushdown, which would otherwise parse each line once per field.
    nested_df = validated_df.select(
        "file_id", "record_no", F.array(record).alias("record")
    )
    return nested_df.select("file_id", "record_no", F.inline_outer("record"))


def _explode_records(
    layouts_df: DataFrame, file_filter: Column, passthrough_column: str
) -> DataFrame:
    """Explode matching files into one row per record, with its ``fields`` and header ``width``.

    A matching file with no records yields one row with a null ``line``.
    """
    max_start = F.greatest(F.size("records"), F.lit(1))
    chunk_starts = F.when(
        file_filter, F.sequence(F.lit(1), max_start, F.lit(RECORDS_PER_CHUNK))
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("records", start, RECORDS_PER_CHUNK)
    )
    return (
        layouts_df.select(
            "file_id",
            passthrough_column,
            F.size("header").alias("width"),
            F.posexplode(chunks).alias("chunk_no", "chunk"),
        )
        .repartition("file_id", "chunk_no")
        .select("*", F.posexplode_outer("chunk").alias("offset", "line"))
        .withColumn(
            "record_no", F.col("chunk_no") * RECORDS_PER_CHUNK + F.col("offset") + 1
        )
        .withColumn("fields", split_csv_fields(F.col("line")))
    )


def _expected_column_names() -> Column:
    return constant_array(EXPECTED_COLUMNS, "string")


def _missing_column_names() -> Column:
    return F.array_except(_expected_column_names(), "header")


def _get_field_text(place: Column) -> Column:
    return null_if_token(unquote(F.get("fields", place)))


def _quarantine_reason() -> Column:
    """Return the reason to quarantine a record, or null if the record is valid."""
    cast_checks_sql = ", ".join(
        f"if(texts[{index}] IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
        for index, (name, data_type) in enumerate(EXPORT_TYPES.items())
        if data_type != "string"
    )
    failed_columns = F.expr(f"nullif(concat_ws('|', {cast_checks_sql}), '')")
    return (
        F.when(F.size("fields") < F.col("width"), "too few fields")
        .when(F.size("fields") > F.col("width"), "too many fields")
        .otherwise(F.concat(F.lit("unreadable number: "), failed_columns))
    )
