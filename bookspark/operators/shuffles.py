"""Shuffle helpers that scale the partition count with table size to bound partition size.

Spark runs a join, window or aggregation with ``spark.sql.shuffle.partitions`` tasks regardless of
input size. When that number is sufficient, these functions leave the query plan unchanged.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookspark.schema import quoted
from bookspark.sources.scratch import checkpoint_table

ROWS_PER_TASK = 250_000
# Above this many partitions Spark buffers shuffle writes, so let partitions grow somewhat first.
UNBUFFERED_TASKS = 200
MAX_ROWS_PER_TASK = 1_000_000
SAMPLES_PER_TASK = 100
SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"


def get_partition_count(row_count: int) -> int:
    """Return the target number of partitions for ``row_count`` rows."""
    preferred = min(math.ceil(row_count / ROWS_PER_TASK), UNBUFFERED_TASKS)
    return max(preferred, math.ceil(row_count / MAX_ROWS_PER_TASK))


def exceeds_shuffle_partitions(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` rows need more than the session's shuffle partition count."""
    return get_partition_count(row_count) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def configure_scan_partitions(
    spark: SparkSession, row_count: int, fed_tasks: int
) -> None:
    """Use smaller scan partitions if shuffling to ``fed_tasks`` tasks requires buffered writes.

    Spark splits files by compressed size, which can put many millions of rows in one partition.
    There is no per-scan option and splits are only planned at execution time, so this raises the
    session's minimum scan partition count and does not restore it. Parquet row groups are never
    split.
    """
    if fed_tasks <= UNBUFFERED_TASKS:
        return
    min_partitions = (
        spark.conf.get(SCAN_TASKS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    if get_partition_count(row_count) > int(min_partitions):
        spark.conf.set(SCAN_TASKS_SETTING, get_partition_count(row_count))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition a large DataFrame by non-skewed keys ahead of a join or window.

    Both sides of a join must be repartitioned with the same ``row_count``.
    """
    if not exceeds_shuffle_partitions(df.sparkSession, row_count):
        return df
    return df.repartition(get_partition_count(row_count), *keys)


def aggregate_by(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, row_count: int | None = None
) -> DataFrame:
    """Aggregate a materialized DataFrame by keys that may be nearly unique.

    Partial aggregation would hold every group of an input split in one task and still shuffle
    nearly all of them. Large tables are therefore repartitioned first, except for hot keys, which
    benefit from map-side aggregation. Sampling detects the hot keys (at most about four per
    partition) and only affects load balancing. Pass ``row_count``, if known, to skip the count
    used to size the partitions.
    """

    def aggregate(subset_df: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            subset_df.groupBy(*extra_keys, *map(quoted, keys))
            .agg(*agg_exprs)
            .drop(*extra_keys)
        )

    row_count = df.count() if row_count is None else row_count
    if not exceeds_shuffle_partitions(df.sparkSession, row_count):
        return aggregate(df)
    num_partitions = get_partition_count(row_count)
    hashable_keys = [
        quoted(name)
        for name, dtype in df.dtypes
        if name in keys and "map<" not in dtype
    ]
    hashed_df = df.withColumn("_hash", F.xxhash64(*hashable_keys))
    sample_size = min(SAMPLES_PER_TASK * num_partitions, row_count)
    key_counts = (
        hashed_df.sample(sample_size / row_count, seed=1).groupBy("_hash").count()
    )
    hot_keys = F.broadcast(
        checkpoint_table(
            key_counts.filter(4 * F.col("count") > sample_size / num_partitions).drop(
                "count"
            )
        )
    )
    non_skewed_df = repartition_by_keys(
        hashed_df.join(hot_keys, "_hash", "left_anti"), ["_hash"], row_count
    )
    skewed_df = hashed_df.join(hot_keys, "_hash", "left_semi")
    return aggregate(non_skewed_df, "_hash").union(aggregate(skewed_df, "_hash"))
