"""Tests for the skew-resistant running total and lookup join operators."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bookspark.operators import lookup, running_totals
from bookspark.operators.lookup import Lookup, measure_size_bytes
from bookspark.operators.running_totals import RunningTotal, with_running_totals
from tests.comparing import assert_same_rows

ROW_COUNT = 6000
TOTALS = [
    RunningTotal("overall", "amount"),
    RunningTotal("by_hotel", "amount", ("hotel",)),
    RunningTotal("price_by_hotel", "price", ("hotel",)),
    RunningTotal("by_both", "amount", ("hotel", "agent")),
]


@pytest.fixture(scope="module")
def crowded(spark):
    """Return skewed data: a third of the rows share hotel, agent and day; some hotels are null."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {
            "id": rng.permutation(ROW_COUNT),
            "hotel": rng.choice([*(f"hotel {n}" for n in range(60)), None], ROW_COUNT),
            "agent": rng.integers(0, 4, ROW_COUNT),
            "day": rng.integers(0, 30, ROW_COUNT),
            "amount": rng.integers(-2, 5, ROW_COUNT),
            "price": rng.random(ROW_COUNT),
        }
    )
    pdf.loc[: ROW_COUNT // 3, ["hotel", "agent", "day"]] = ["crowded", 0, 12]
    return spark.createDataFrame(pdf)


def max_partition_share(df) -> float:
    return (
        max(count for _, count in df.groupBy(F.spark_partition_id()).count().collect())
        / ROW_COUNT
    )


@pytest.mark.parametrize("slice_rows", [150, 10**6])
def test_running_totals_match_window_sum(crowded, monkeypatch, slice_rows):
    monkeypatch.setattr(running_totals, "MAX_SLICE_ROWS", slice_rows)

    def window_sum(total: RunningTotal):
        window = (
            Window.partitionBy(*total.within)
            .orderBy("day", "id")
            .rowsBetween(-ROW_COUNT, -1)
        )
        return F.zeroifnull(F.sum(total.amount).over(window))

    actual_df = with_running_totals(crowded, [F.col("day"), F.col("id")], TOTALS)
    assert_same_rows(
        actual_df,
        crowded.withColumns({total.name: window_sum(total) for total in TOTALS}),
    )


def test_running_totals_spread_skewed_key_across_partitions(crowded, monkeypatch):
    monkeypatch.setattr(running_totals, "MAX_SLICE_ROWS", 300)
    actual_df = with_running_totals(crowded, [F.col("day"), F.col("id")], TOTALS)
    assert max_partition_share(actual_df) < 0.1


def test_partition_size_stays_bounded_as_table_grows(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)

    def measure_largest_partition(row_count: int) -> float:
        df = spark.range(row_count).withColumn("amount", F.lit(1))
        return max_partition_share(with_running_totals(df, [F.col("id")], TOTALS[:1]))

    assert measure_largest_partition(2_000_000) < 2 * measure_largest_partition(400_000)


def test_running_totals_handle_empty_input(crowded):
    assert with_running_totals(crowded.where("id < 0"), [F.col("id")], TOTALS).isEmpty()


@pytest.mark.parametrize("limit", [0, 2**20])
def test_lookup_matches_null_safe_left_join(crowded, monkeypatch, setting, limit):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    setting("spark.sql.autoBroadcastJoinThreshold", "0")
    count_lookup = Lookup(
        crowded.where("agent < 3").groupBy("hotel", "agent").count(), ["hotel", "agent"]
    )
    assert count_lookup.is_small == bool(limit)
    expected_count = F.when(
        F.col("agent") < 3, F.count("*").over(Window.partitionBy("hotel", "agent"))
    )
    assert_same_rows(
        count_lookup.attach(crowded, "id"), crowded.withColumn("count", expected_count)
    )


def test_large_lookup_spreads_skewed_key_across_partitions(crowded, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "32")
    joined_df = Lookup(crowded.groupBy("hotel").count(), ["hotel"]).attach(
        crowded, "id"
    )
    assert max_partition_share(joined_df) < 0.15


def test_measure_size_bytes_reports_uncompressed_size(spark):
    compressible_df = spark.range(1000).select(F.repeat(F.lit("é"), 2000).alias("name"))
    assert measure_size_bytes(compressible_df) >= 4_000_000


def test_range_filter_covers_all_keys_and_skips_large_gaps(spark):
    keys_df = spark.createDataFrame([(-5,), (3,), (4,), (9000,), (None,)], "id long")
    filtered_df = spark.range(-100, 10_000).where(
        lookup.build_range_filter(keys_df, "id")
    )
    assert [row.id for row in filtered_df.collect()] == [*range(-5, 5), 9000]


def test_slice_boundaries_split_large_tables_evenly(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    sort_keys_df = spark.range(0, 24_000_000, 1, 8).select(
        F.struct("id").alias("_place")
    )
    boundaries = [
        boundary["id"]
        for boundary in running_totals._compute_slice_boundaries(
            sort_keys_df, 24_000_000
        )
    ]
    assert (
        max(np.diff([0, *boundaries, 24_000_000]))
        < 1.15 * running_totals.MAX_SLICE_ROWS
    )


def test_slice_offsets_only_include_groups_seen_in_earlier_slices(spark):
    rows = [(0, "old", 2), (1, "old", 3), (1, "new", 4), (2, "old", 1)]
    sliced_df = spark.createDataFrame(rows, "_slice int, hotel string, amount int")
    offsets_df = running_totals._compute_slice_offsets(
        sliced_df, ["hotel"], TOTALS[1:2]
    )
    actual = offsets_df.select("_slice", "hotel", "amount").collect()
    assert sorted(actual) == [(1, "old", 2), (2, "old", 5)]
