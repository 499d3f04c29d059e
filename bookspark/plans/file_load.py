"""Load delivered CSV files into a warehouse, with a record-level audit trail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookspark.operators.lookup import Lookup
from bookspark.operators.running_totals import RunningTotal, with_running_totals
from bookspark.plans.intake import IngestionResult, ingest_files
from bookspark.plans.star_schema import write_checked_warehouse
from bookspark.quality.cleaning import get_valid_bookings, clean
from bookspark.quality.deliveries import QUARANTINED
from bookspark.quality.outliers import OutlierRule
from bookspark.schema import BOOKING_TYPES
from bookspark.sources.scratch import releasing_scratch, materialize
from bookspark.sources.tables import publishing, read_table, write_table
from bookspark.warehouse.model import FACT_ID_COLUMNS

OUTCOMES_TABLE = "record_outcomes"


def load_warehouse_from_files(delivered: DataFrame, output: str) -> DataFrame:
    """Ingest and clean CSV deliveries, assign booking IDs, and build the warehouse.

    All files are treated as one export, ordered by file and record. Valid bookings get sequential
    IDs from 1 in that order. In addition to the ingestion and warehouse tables, writes and returns
    ``record_outcomes``: the outcome of each record and, if it was loaded, the IDs of its fact row.
    ``output`` is only modified if the warehouse passes its integrity checks.
    """
    spark = delivered.sparkSession
    with releasing_scratch(spark), publishing(spark, output) as staging_dir:
        ingested = ingest_files(delivered, staging_dir)
        export_df = _combine_accepted_records(ingested)
        rule = OutlierRule.fit(ingested.accepted)
        cleaned_df = materialize(clean(export_df.drop("file_id", "record_no"), rule))
        bookings_df = materialize(
            _assign_sequential_ids(get_valid_bookings(cleaned_df))
        )
        facts_df = write_checked_warehouse(
            bookings_df.select(*BOOKING_TYPES), staging_dir
        ).facts

        loaded_ids = bookings_df.select("row_id", "booking_id").join(
            facts_df.select(*FACT_ID_COLUMNS), "booking_id"
        )
        cleaned_ids = cleaned_df.select("row_id", F.lit(True).alias("is_first"))
        lineage_df = export_df.join(cleaned_ids, "row_id", "left").join(
            loaded_ids, "row_id", "left"
        )
        outcome = (
            F.when(F.isnotnull("booking_id"), "loaded")
            .when(F.col("is_first"), "rejected")
            .when(rule.accepts(), "repeat")
            .when(rule.accepts_price(), "stays_dropped")
            .otherwise("adr_dropped")
        )
        accepted_df = lineage_df.select(
            "file_id", "record_no", outcome.alias("outcome"), *FACT_ID_COLUMNS
        )
        quarantined_df = ingested.quarantined.select(
            "file_id", "record_no", F.lit(QUARANTINED).alias("outcome")
        )
        write_table(
            accepted_df.unionByName(quarantined_df, allowMissingColumns=True),
            staging_dir,
            OUTCOMES_TABLE,
        )
    return read_table(spark, output, OUTCOMES_TABLE)


def _combine_accepted_records(ingested: IngestionResult) -> DataFrame:
    """Return the accepted records with a global ``row_id`` that continues across files."""
    record_counts = ingested.files.select("file_id", "record_count")
    file_offsets = with_running_totals(
        record_counts, [F.col("file_id")], [RunningTotal("earlier", "record_count")]
    )
    joined_df = Lookup(file_offsets.drop("record_count"), ["file_id"]).attach(
        ingested.accepted, "record_no"
    )
    return joined_df.withColumn("row_id", F.col("earlier") + F.col("record_no")).drop(
        "earlier"
    )


def _assign_sequential_ids(valid_df: DataFrame) -> DataFrame:
    """Assign consecutive booking IDs, keeping each row's position in the export as ``row_id``."""
    df = valid_df.withColumnRenamed("booking_id", "row_id").withColumn("one", F.lit(1))
    indexed_df = with_running_totals(
        df, [F.col("row_id")], [RunningTotal("earlier", "one")]
    )
    return indexed_df.withColumn("booking_id", F.col("earlier") + 1).drop(
        "earlier", "one"
    )
