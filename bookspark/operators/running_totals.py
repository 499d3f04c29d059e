"""Exact running totals over preceding rows, without loading a whole group into one task.

A plain window sends each group to one task. Here the ordered table is range-partitioned into
slices of roughly equal size, regardless of group. Per-slice partial sums give each group's offset,
its total over all preceding slices. These offsets are added to their slice as extra rows that
sort first, so an ordinary window within the slice gives the exact total.

Because slices are independent of the groups, totals over any number of grouping keys share one
shuffle of the rows, with no join or broadcast. Partial sums are aggregated map-side. The keys and
amounts get an extra shuffle only if there would be too many partial sums for that.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookspark.operators.search import with_count_below
from bookspark.operators.shuffles import repartition_by_keys, configure_scan_partitions
from bookspark.schema import quoted

MIN_SLICE_ROWS = 10_000
# A task buffers its slice once per sort key, up to 2 KB per row across all history features.
MAX_SLICE_ROWS = 200_000
MAX_SLICES = 200_000
SAMPLES_PER_SLICE = 50
# With many slices, sampling error leaves some oversized, so the sample grows with the row count.
ROWS_PER_SAMPLE = 200
MAX_SAMPLES = 2_000_000


@dataclass(frozen=True)
class RunningTotal:
    """An output column that sums ``amount`` over preceding rows, grouped by ``within``."""

    name: str
    amount: str
    within: tuple[str, ...] = ()


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    totals: Sequence[RunningTotal],
    row_count: int | None = None,
) -> DataFrame:
    """Add each running total over the strictly preceding rows, or 0 if there are none.

    ``order`` must be non-null numeric columns that together are unique within each group. Null is
    a valid group key. Passing ``row_count`` avoids counting the rows to size the slices.
    ``df`` is scanned several times, mostly for a few columns, so it should be stored or
    checkpointed. List the totals with the most groups first to save memory. With very many slices,
    the session is reconfigured to use smaller scan partitions; see ``configure_scan_partitions``.
    """
    spark = df.sparkSession
    sort_key = F.struct(
        *(column.alias(f"part_{index}") for index, column in enumerate(order))
    )
    keyed_df = df.withColumn("_place", sort_key)
    row_count = df.count() if row_count is None else row_count
    configure_scan_partitions(
        spark, row_count, fed_tasks=_slice_count(spark, row_count)
    )
    groupings = list(dict.fromkeys(frozenset(total.within) for total in totals))
    sample = _collect_ordered_sample(keyed_df, row_count, groupings)
    boundaries = _compute_slice_boundaries(keyed_df, row_count, sample)
    sort_columns = [f"_place_{index}" for index in range(len(order))]
    sliced_df = with_count_below(keyed_df, "_slice", "_place", boundaries).selectExpr(
        "* EXCEPT (_place)",
        *(f"_place.part_{i} AS {column}" for i, column in enumerate(sort_columns)),
    )

    def repartition_by_slice(input_df: DataFrame) -> DataFrame:
        return input_df.repartitionById(len(boundaries) + 1, F.col("_slice"))

    keys = list(dict.fromkeys(key for total in totals for key in total.within))
    amount_columns = [total.amount for total in totals]
    projected_df = sliced_df.select(*dict.fromkeys(["_slice", *keys, *amount_columns]))
    if not _sums_are_few(spark, sample, row_count):
        projected_df = repartition_by_slice(projected_df)
    offsets_df = _compute_slice_offsets(projected_df, keys, totals, row_count)
    result_df = repartition_by_slice(
        sliced_df.unionByName(offsets_df, allowMissingColumns=True)
    )

    def sum_preceding(total: RunningTotal) -> Column:
        in_scope_sql = f"_scope IS NULL OR _scope = {_grouping_id(keys, total.within)}"
        window = Window.partitionBy(*total.within, "_slice").orderBy(*sort_columns)
        sum_expr = F.expr(f"sum(if({in_scope_sql}, {total.amount}, NULL))")
        return F.zeroifnull(
            sum_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    # Each grouping re-sorts the slice, so drop its offset rows before the next sort buffers them.
    for within in groupings:
        total_columns = {
            total.name: sum_preceding(total)
            for total in totals
            if set(total.within) == within
        }
        is_applied_offset = F.col("_scope").eqNullSafe(_grouping_id(keys, within))
        result_df = result_df.withColumns(total_columns).filter(~is_applied_offset)
    output_columns = dict.fromkeys([*df.columns, *(total.name for total in totals)])
    return result_df.select(*map(quoted, output_columns))


def _slice_count(spark: SparkSession, row_count: int) -> int:
    parallelism = spark.sparkContext.defaultParallelism
    num_slices = max(
        min(parallelism, row_count // MIN_SLICE_ROWS),
        math.ceil(row_count / MAX_SLICE_ROWS),
        2,
    )
    return min(num_slices, MAX_SLICES)


def _collect_ordered_sample(
    keyed_df: DataFrame, row_count: int, groupings: Sequence[Collection[str]] = ()
) -> pa.Table:
    """Collect a sorted sample with each row's sort key, input partition ID and group hashes."""
    num_slices = _slice_count(keyed_df.sparkSession, row_count)
    sample_size = max(num_slices * SAMPLES_PER_SLICE, row_count // ROWS_PER_SAMPLE)
    fraction = min(sample_size, MAX_SAMPLES) / max(row_count, 1)
    group_hashes = (
        F.hash(F.lit(0), *sorted(keys)).alias(f"group_{i}")
        for i, keys in enumerate(groupings)
    )
    sample_df = keyed_df.sample(fraction=min(fraction, 1.0), seed=1)
    sample = sample_df.select(
        "_place.*", F.spark_partition_id().alias("task"), *group_hashes
    ).toArrow()
    return sample.sort_by(
        [(column, "ascending") for column in keyed_df.select("_place.*").columns]
    )


def _compute_slice_boundaries(
    keyed_df: DataFrame, row_count: int, sample: pa.Table | None = None
) -> list[dict]:
    """Return sampled sort keys that split the table evenly. They affect balance, not results."""
    sample = _collect_ordered_sample(keyed_df, row_count) if sample is None else sample
    if not sample.num_rows:
        return []
    num_slices = _slice_count(keyed_df.sparkSession, row_count)
    boundary_indexes = sorted(
        {index * sample.num_rows // num_slices for index in range(1, num_slices)}
    )
    return (
        sample.select(keyed_df.select("_place.*").columns)
        .take(boundary_indexes)
        .to_pylist()
    )


def _sums_are_few(spark: SparkSession, sample: pa.Table, row_count: int) -> bool:
    """Return whether to aggregate map-side. This affects only performance, never the result.

    There must be fewer partial sums than rows, and no task on either side of their shuffle may
    hold more of them than one slice could produce.
    """
    if not sample.num_rows:
        return False
    groups_per_task = _estimate_groups_per_task(
        sample, row_count, _slice_count(spark, row_count)
    )
    max_groups = max(
        groups_per_task.max(),
        groups_per_task.sum() / int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return groups_per_task.sum() < row_count and max_groups <= MAX_SLICE_ROWS * len(
        _group_columns(sample)
    )


def _estimate_groups_per_task(
    sample: pa.Table, row_count: int, num_slices: int
) -> np.ndarray:
    """Estimate the number of distinct (slice, group) pairs per scan task, erring on the high side.

    A chunk is the part of a slice that one task reads. Each group contributes its expected row
    count in the chunk, based on its sample frequency and capped at 1. Groups sampled only once
    represent rows with unique keys.
    """
    sample_size = sample.num_rows
    task_ids = sample["task"].to_numpy().astype("int64")
    chunk_ids, sample_counts = np.unique(
        task_ids * num_slices + np.arange(sample_size) * num_slices // sample_size,
        return_counts=True,
    )
    chunk_sizes, size_indexes = np.unique(
        sample_counts * row_count / sample_size, return_inverse=True
    )
    estimated_groups = np.zeros(len(chunk_sizes))
    for name in _group_columns(sample):
        _, group_sizes = np.unique(sample[name].to_numpy(), return_counts=True)
        frequencies, num_groups = np.unique(
            group_sizes[group_sizes > 1] / sample_size, return_counts=True
        )
        estimated_groups += (
            np.minimum(np.outer(chunk_sizes, frequencies), 1) @ num_groups
        )
        estimated_groups += (
            chunk_sizes * np.count_nonzero(group_sizes == 1) / sample_size
        )
    return np.bincount(chunk_ids // num_slices, weights=estimated_groups[size_indexes])


def _group_columns(sample: pa.Table) -> list[str]:
    return [name for name in sample.column_names if name.startswith("group_")]


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    totals: Sequence[RunningTotal],
    row_count: int = 0,
) -> DataFrame:
    """Sum each group's amounts over all preceding slices, for every slice in which it recurs.

    Slice and group counts both grow with the table, so there can be about as many offsets as rows.
    Input already partitioned by slice is aggregated in place; grouping sets would shuffle it again.
    """
    amount_columns = list(dict.fromkeys(total.amount for total in totals))
    groupings = {_grouping_id(keys, total.within): total.within for total in totals}

    def build_group_key(grouping_id: int) -> Column:
        key_columns = (
            F.when(F.lit(key in groupings[grouping_id]), F.col(key)).alias(key)
            for key in keys
        )
        return F.struct(F.lit(grouping_id).alias("_scope"), *key_columns)

    exploded_df = sliced_df.select(
        "_slice", F.inline(F.array(*map(build_group_key, groupings))), *amount_columns
    )
    partial_sums_df = exploded_df.groupBy("_slice", "_scope", *keys).agg(
        *(F.sum(amount).alias(amount) for amount in amount_columns)
    )
    repartitioned_df = repartition_by_keys(
        partial_sums_df, ["_scope", *keys], row_count
    )
    window = Window.partitionBy("_scope", *keys).orderBy("_slice")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = repartitioned_df.withColumns(
        {amount: F.sum(amount).over(window) for amount in amount_columns}
    )
    return offsets_df.filter(
        " OR ".join(f"{amount} IS NOT NULL" for amount in amount_columns)
    )


def _grouping_id(keys: Sequence[str], within: Collection[str]) -> int:
    """Return a grouping's bitmask: one bit per key, set if the key is not in ``within``."""
    return sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in within)
