"""Test that task size stays bounded as tables grow, even with few configured shuffle partitions."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from bookspark.operators import running_totals, shuffles
from bookspark.operators.lookup import Lookup
from bookspark.quality.cleaning import drop_duplicate_rows
from bookspark.queries import features, modeling
from bookspark.sources.tables import read_table
from tests.builders import make_booking, make_raw_row, table, write_test_tables
from tests.comparing import assert_same_rows, get_physical_plan, run_statement

ROW_COUNT = 1200
ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, setting):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(running_totals, "MAX_SLICE_ROWS", ROWS_PER_TASK)
    setting("spark.sql.shuffle.partitions", "2")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write synthetic bookings with high-cardinality keys and return their directory.

    A third of the rows share the same hotel and agent, and some have a null country.
    """
    rows = [
        make_booking(
            n,
            hotel=f"City Hotel {n % 200 if n % 3 else 0}",
            agent=n % 350 if n % 3 else 0,
            country=f"C{n % 10}" if n % 10 else None,
            is_canceled=int(n % 7 < 3),
            lead_time=n % 90,
            adr=50.0 + n % 83,
        )
        for n in range(ROW_COUNT)
    ]
    return write_test_tables(tmp_path_factory.mktemp("many_keys"), {"bookings": rows})


@pytest.fixture
def bookings(spark, folder):
    return read_table(spark, folder, "bookings")


def max_partition_size(df) -> int:
    return max(
        np.bincount(df.withColumn("task", F.spark_partition_id()).toArrow()["task"])
    )


@pytest.mark.parametrize("row_count", [1, 10**4, 10**8, 10**11])
def test_rows_per_task_are_bounded_at_any_table_size(row_count):
    assert (
        row_count / shuffles.get_partition_count(row_count)
        <= shuffles.MAX_ROWS_PER_TASK
    )


def test_large_lookup_bounds_partition_size_with_null_keys_and_narrower_key_types(
    bookings,
):
    join_keys = ["agent", "country"]
    counts_df = bookings.groupBy(F.col("agent").cast("int"), "country").count()
    joined_df = Lookup(counts_df, join_keys).attach(bookings)
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 2
    assert max_partition_size(joined_df) < 3 * ROWS_PER_TASK
    expected_count = F.count("*").over(Window.partitionBy(*join_keys))
    assert_same_rows(joined_df, bookings.withColumn("count", expected_count))


def assert_correct_with_size_based_rebalance(query, spark, folder) -> None:
    actual_df = query(spark, folder)
    partition_counts = re.findall(
        r"hashpartitioning\(.*_scope.*, (\d+)\), [A-Z]", get_physical_plan(actual_df)
    )
    assert str(ROW_COUNT // ROWS_PER_TASK) in partition_counts
    assert not re.search(r"hashpartitioning\(.*_slice", get_physical_plan(actual_df))
    assert_same_rows(actual_df, run_statement(query.__name__, folder))


def test_train_only_history_computes_offsets_in_small_tasks(spark, folder):
    assert_correct_with_size_based_rebalance(
        modeling.train_only_cancel_history, spark, folder
    )


def test_cancel_history_computes_offsets_in_small_tasks(spark, folder):
    assert_correct_with_size_based_rebalance(
        features.cancel_history_features, spark, folder
    )


def test_price_history_computes_offsets_in_small_tasks(spark, folder):
    assert_correct_with_size_based_rebalance(
        features.price_history_features, spark, folder
    )


def test_deduplication_bounds_partition_size_with_skewed_duplicates(spark):
    unique_rows = [
        make_raw_row(n, lead_time=n, country=None if n % 2 else "PRT")
        for n in range(700)
    ]
    duplicates = [row | {"row_id": 1000 + n} for n, row in enumerate(unique_rows[:100])]
    skewed_duplicates = [unique_rows[5] | {"row_id": 2000 + n} for n in range(400)]
    extra_columns = {
        "note.v2": F.lit("late"),
        "tags": F.create_map(F.lit("lead"), "lead_time"),
    }
    raw_df = table(
        spark, "raw_bookings", [*skewed_duplicates, *duplicates, *unique_rows]
    ).withColumns(extra_columns)
    deduplicated_df = drop_duplicate_rows(raw_df)
    assert max_partition_size(deduplicated_df) < 2 * ROWS_PER_TASK
    assert_same_rows(
        deduplicated_df.drop(*extra_columns), table(spark, "raw_bookings", unique_rows)
    )
