"""Lookup joins for large tables that handle any key cardinality and skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookspark.operators.shuffles import (
    repartition_by_keys,
    exceeds_shuffle_partitions,
    get_partition_count,
)
from bookspark.sources.scratch import checkpoint_table

MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_FIELD = 12
MAX_RANGES = 32
SAMPLES_PER_TASK = 200

# With 3 bits per key in 64-bit words, the Bloom filter's false positive rate is about 4%.
KEYS_PER_WORD = 8


class Lookup:
    """A checkpointed table with one row per key, whose measured size picks the join strategy.

    A small table is broadcast, so the large side is never shuffled. Otherwise both sides are
    shuffled, and skewed keys are salted across several tasks. Joins are null-safe: a null key
    matches a null key.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = checkpoint_table(table)
        self.keys = list(keys)
        self.is_small = _fits_broadcast(self.table)

    def attach(self, df: DataFrame, row_key: str = "booking_id") -> DataFrame:
        """Left join the lookup columns onto ``df``; unmatched keys get nulls.

        ``row_key`` names a column that identifies rows and is used to salt skewed keys.
        """
        if self.is_small:
            return join_null_safe(df, F.broadcast(self.table), self.keys)
        return salted_join(df, self.table, self.keys, row_key)


def left_join_stored(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join to a stored table in which ``key`` is unique. Null keys never match.

    If the table's files are small enough, Spark broadcasts it automatically and it is not measured.
    """
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(estimated_bytes) <= _auto_broadcast_threshold(df.sparkSession):
        return df.join(table, key, "left")
    return Lookup(table.dropna(subset=key), [key]).attach(df)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a table and add a broadcast hint if its measured size is within the threshold.

    Without the hint, Spark learns the size only after it has shuffled the other side of a join.
    """
    checkpointed_df = checkpoint_table(table)
    return (
        F.broadcast(checkpointed_df)
        if _fits_broadcast(checkpointed_df)
        else checkpointed_df
    )


def sparse_left_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join on an integer key, optimized for a wide, stored ``df`` with few matching rows.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the rows that pass it are shuffled. The filter stays within the broadcast threshold, and
    its size affects only how many false positives are shuffled, never the result.
    """
    lookup_df = checkpoint_table(table)
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    max_words = get_broadcast_threshold(df.sparkSession) // (2 * BYTES_PER_FIELD)
    num_words = min(math.ceil(lookup_df.count() / KEYS_PER_WORD), max_words)
    if num_words < 1:
        return df.join(lookup_df, key, "left")

    hash_sql = f"xxhash64(bigint({key}))"
    word_index = F.expr(f"pmod({hash_sql}, {num_words})")
    bit_positions = (
        f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in (46, 52, 58)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = checkpoint_table(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidate_df, unmatched_df = (
        probed_df.filter(cond).drop(*bloom_df.columns)
        for cond in (might_match, ~might_match)
    )
    return candidate_df.join(lookup_df, key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def build_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges covering an integer key's values, for Parquet pushdown."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket_width = (max_key - min_key) // MAX_RANGES + 1
    buckets = df.dropna(subset=key).groupBy(F.expr(f"{key} div {bucket_width}"))
    ranges = buckets.agg(F.min(key), F.max(key)).collect()
    return F.expr(
        " OR ".join(
            f"{key} >= {lower} AND {key} <= {upper}" for _, lower, upper in ranges
        )
    )


def measure_size_bytes(table: DataFrame) -> int:
    """Compute a flat table's uncompressed size from its row count, strings and numeric arrays."""
    size_exprs = [f"{BYTES_PER_FIELD * len(table.columns)}L"]
    for name, data_type in table.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"zeroifnull(octet_length({name}))")
        elif data_type.startswith("array"):
            size_exprs.append(f"{BYTES_PER_FIELD}L * zeroifnull(array_size({name}))")
    return table.selectExpr(f"zeroifnull(sum({' + '.join(size_exprs)}))").first()[0]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size to broadcast, or a negative value if broadcasts are disabled.

    Spark's own threshold is conservative because it applies to estimates, so it can only raise
    this limit.
    """
    threshold = _auto_broadcast_threshold(spark)
    return threshold if threshold < 0 else max(threshold, MAX_BROADCAST_BYTES)


def join_null_safe(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on identically named keys using null-safe equality."""
    key_aliases = {key: f"_matched_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(table.withColumnsRenamed(key_aliases), condition, "left").drop(
        *key_aliases.values()
    )


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], row_key: str
) -> DataFrame:
    """Left join with a shuffle, salting skewed keys so that none overloads a single task.

    Skewed keys are detected from a sample, which affects only the balance, never the result. A key
    is skewed if it exceeds the average partition size, so there are fewer such keys than partitions.
    This bounds both the broadcast key list and the number of replicated lookup rows. The salt also
    depends on the input partition, so even rows with the same ``row_key`` are distributed.
    """
    spark = df.sparkSession
    row_count = max(df.count(), 1)
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        get_partition_count(row_count),
    )
    samples_per_partition = min(math.ceil(row_count / num_partitions), SAMPLES_PER_TASK)
    sample_df = df.select(*keys).sample(
        min(samples_per_partition * num_partitions / row_count, 1.0), seed=1
    )
    salt_counts_df = sample_df.groupBy(*keys).agg(
        F.ceil(4 * F.count("*") / samples_per_partition).alias("_salts")
    )
    skewed_keys_df = F.broadcast(
        checkpoint_table(salt_counts_df.filter("_salts > 4").repartition(1))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = join_null_safe(df, skewed_keys_df, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(row_key, F.spark_partition_id()), num_salts)
    )
    replicated_df = join_null_safe(table, skewed_keys_df, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if exceeds_shuffle_partitions(spark, row_count):
        joined_df = _repartitioned_join(
            salted_df, replicated_df.drop("_salts"), [*keys, "_salt"], row_count
        )
    else:
        joined_df = join_null_safe(
            salted_df, replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"]
        )
    return joined_df.drop("_salt", "_salts")


def _repartitioned_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Perform a null-safe left join with the partition count sized for ``row_count``.

    With ``<=>`` Spark would shuffle both sides again, so the join keys are packed into one struct,
    whose null fields compare as equal.
    """
    common_type = df.select(*keys).union(table.select(*keys)).schema.toNullable()
    join_key = F.struct(*keys).cast(common_type)
    left_df = repartition_by_keys(df.withColumn("_key", join_key), ["_key"], row_count)
    right_df = repartition_by_keys(
        table.withColumn("_key", join_key).drop(*keys), ["_key"], row_count
    )
    return left_df.join(right_df.hint("merge"), "_key", "left").drop("_key")


def _auto_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _fits_broadcast(table: DataFrame) -> bool:
    return measure_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)
