"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from bookspark.errors import BooksparkError
from bookspark.modeling.dataset import ModelingDataset
from bookspark.plans import (
    end_to_end,
    feature_tables,
    file_load,
    intake,
    modeling_data,
    scoring,
    star_schema,
    summary_tables,
)
from bookspark.queries.catalogue import get_named_queries
from bookspark.schema import (
    BOOKING_TYPES,
    DELIVERY_TYPES,
    RAW_BOOKING_TYPES,
    UPDATE_TYPES,
)
from bookspark.session import build_session
from bookspark.sources.tables import read_bookings, stream_parquet, write_table
from bookspark.streaming import current_state
from bookspark.streaming import intake as streaming_intake

BATCH_JOBS = {
    "run-all": end_to_end.run_all_stages,
    "ingest": intake.ingest_landing_folder,
    "check": intake.check_export,
    "clean": intake.clean_export,
    "admit": intake.admit_bookings,
    "summaries": summary_tables.build_intermediate_tables,
    "apply-updates": summary_tables.apply_booking_updates,
    "store-daily": summary_tables.store_daily_summary,
    "refresh-daily": summary_tables.refresh_daily_summary,
    "warehouse": star_schema.build_warehouse,
    "load-files": file_load.load_warehouse_from_files,
    "period": star_schema.read_period,
    "merge": star_schema.merge_into_warehouse,
    "reports": star_schema.export_reports,
    "features": feature_tables.build_features,
    "explore": feature_tables.export_exploration,
    "modeling": modeling_data.build_modeling_dataset,
    "select": modeling_data.report_feature_selection,
    "summarise": modeling_data.summarise_preprocessing,
    "dictionary": modeling_data.build_feature_dictionary,
    "methods": modeling_data.describe_preprocessing,
    "evaluate": scoring.evaluate_model,
    "train": scoring.train_model,
    "score": scoring.score_export,
}

# Each streaming job takes its input stream as the first parameter, read with the given schema.
STREAM_JOBS = {
    "stream-ingest": (streaming_intake.ingest_files, DELIVERY_TYPES),
    "stream-validate": (streaming_intake.validate_bookings, RAW_BOOKING_TYPES),
    "stream-deduplicate": (streaming_intake.deduplicate_bookings, RAW_BOOKING_TYPES),
    "stream-risk": (streaming_intake.score_risk, RAW_BOOKING_TYPES),
    "stream-demand": (current_state.track_hotel_demand, BOOKING_TYPES),
    "stream-status": (current_state.track_latest_status, UPDATE_TYPES),
    "stream-cancellations": (current_state.track_cancellations, UPDATE_TYPES),
}

# Option parsers by parameter type; options of any other type remain strings.
OPTION_PARSERS = {int: int, date: date.fromisoformat}

PREVIEW_ROWS = 60


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("bookspark").setLevel(logging.INFO)
    spark = build_session(f"bookspark {options.command}")
    try:
        result = options.run(spark, options)
    except BooksparkError as error:
        print(f"bookspark: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS, truncate=50)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "bookspark", description="Hotel booking analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_job(name: str, job: Callable, runner: Callable) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is not SparkSession:
                job_parser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    type=OPTION_PARSERS.get(_parameter_type(parameter), str),
                )
        job_parser.set_defaults(run=runner)
        return job_parser

    for name, job in BATCH_JOBS.items():
        add_job(name, job, _run_batch)
    for name, (job, _) in STREAM_JOBS.items():
        add_job(name, job, _run_stream).add_argument(
            "--interval",
            help='keep running with a batch every so often, such as "1 minute"',
        )
    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a folder of tables."
    )
    query_parser.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("--tables", required=True, metavar="PATH")
    query_parser.add_argument(
        "--output", metavar="PATH", help="also store the result in this folder"
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> object:
    job = BATCH_JOBS[options.command]
    parameters = inspect.signature(job).parameters.values()
    return job(
        *(_resolve_argument(spark, parameter, options) for parameter in parameters)
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    build_job, column_types = STREAM_JOBS[options.command]
    source_param, *other_params = inspect.signature(build_job).parameters.values()
    stream_df = stream_parquet(spark, getattr(options, source_param.name), column_types)
    job = build_job(
        stream_df,
        *(_resolve_argument(spark, parameter, options) for parameter in other_params),
    )
    return (
        job.start(options.interval).awaitTermination()
        if options.interval
        else job.catch_up()
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result_df = get_named_queries()[options.name](spark, options.tables)
    return (
        write_table(result_df, options.output, options.name)
        if options.output
        else result_df
    )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
):
    """Resolve a job parameter to the session, the option's value or the dataset at that path."""
    if parameter.annotation is SparkSession:
        return spark
    value = getattr(options, parameter.name)
    reader = {DataFrame: read_bookings, ModelingDataset: ModelingDataset.read}.get(
        _parameter_type(parameter)
    )
    return reader(spark, value) if reader and value else value


def _parameter_type(parameter: inspect.Parameter) -> type:
    """Return a parameter's annotated type, unwrapping ``Optional``."""
    return (get_args(parameter.annotation) or [parameter.annotation])[0]
