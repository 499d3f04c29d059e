"""Helpers for comparing a Spark result with the DuckDB statement of the same name."""

import csv
import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bookspark.queries.statements import render_duckdb_statement
from bookspark.sources import files
from bookspark.sources.scratch import get_shared_folder


def run_statement(name: str, folder: str) -> pa.Table:
    """Run one of the library's DuckDB statements by name."""
    return run_sql(render_duckdb_statement(name), folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def read_report(path: str | Path) -> list[dict[str, str]]:
    """Read a CSV report without Spark, as an external consumer would."""
    with open(path, encoding="utf-8-sig", newline="") as file:
        return list(csv.DictReader(file))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def list_checkpoint_files(spark: SparkSession) -> set[str]:
    """Return the paths of the session's checkpoints."""
    get_shared_folder(spark)
    return set(
        files.glob_paths(spark, f"{spark.sparkContext.getCheckpointDir()}/rdd-*")
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} has other nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            mismatches = [pair for pair in pairs if pair[0] != pair[1]]
            raise AssertionError(
                f"{field.name} differs in {len(mismatches)} rows: {mismatches[:5]}"
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]
