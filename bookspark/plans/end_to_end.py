"""Resumable end-to-end pipeline from a raw export to a modeling dataset."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bookspark.modeling.dataset import COMBINED, INCOMPLETE
from bookspark.modeling.split import SPLITS
from bookspark.plans.feature_tables import FEATURES, build_features
from bookspark.plans.intake import CLEANED_TABLE, admit_bookings, clean_export
from bookspark.plans.modeling_data import build_modeling_dataset
from bookspark.plans.progress import Stage, run_stages
from bookspark.plans.star_schema import build_warehouse, export_reports
from bookspark.plans.summary_tables import SUMMARY_BUILDERS, build_intermediate_tables
from bookspark.schema import EXPECTED_COLUMNS, require_columns
from bookspark.sources.csv_files import read_export
from bookspark.sources.tables import read_parquet, read_row_counts, table_path
from bookspark.warehouse.model import FACT_TABLE, TABLES

# Output tables per stage: those whose row counts are reported, and intermediate ones.
REPORTED_TABLES = {
    "clean": (CLEANED_TABLE,),
    "admit": ("rejected",),
    "summaries": ("modeling_base", *SUMMARY_BUILDERS),
    "warehouse": TABLES,
    "features": (FEATURES,),
    "modeling": (INCOMPLETE, *SPLITS),
}
OTHER_TABLES = {
    "admit": ("bookings",),
    "summaries": (CLEANED_TABLE,),
    "modeling": (COMBINED,),
}


def run_all_stages(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Run the cleaning, validation, summary, warehouse, report, feature and preprocessing stages.

    Each stage writes to a directory named after it and reads only the persisted output of earlier
    stages. Returns the ``row_count`` of each main output.
    """
    require_columns(read_export(spark, export), EXPECTED_COLUMNS, "raw export")

    def get_table_path(stage_name: str, table: str) -> str:
        return table_path(f"{output}/{stage_name}", table)

    def make_stage(
        name: str, job: Callable[[SparkSession, str, str], object], input_path: str
    ) -> Stage:
        tables = REPORTED_TABLES.get(name, ()) + OTHER_TABLES.get(name, ())
        run = partial(job, spark, input_path, f"{output}/{name}")
        return Stage(name, run, [get_table_path(name, table) for table in tables])

    bookings_path = get_table_path("admit", "bookings")
    stages = [
        make_stage("clean", clean_export, export),
        make_stage("admit", admit_bookings, get_table_path("clean", CLEANED_TABLE)),
        make_stage("summaries", build_intermediate_tables, bookings_path),
        make_stage("warehouse", build_warehouse, bookings_path),
        make_stage("reports", export_reports, f"{output}/warehouse"),
        make_stage("features", build_features, bookings_path),
        make_stage("modeling", _preprocess, get_table_path("features", FEATURES)),
    ]
    run_stages(spark, stages, [export], output)

    reported_paths = {
        "facts" if table == FACT_TABLE else table: get_table_path(name, table)
        for name, tables in REPORTED_TABLES.items()
        for table in tables
    }
    return read_row_counts(spark, reported_paths).withColumnRenamed(
        "name", "output_name"
    )


def _preprocess(spark: SparkSession, features: str, output: str) -> None:
    build_modeling_dataset(read_parquet(spark, features), output)
