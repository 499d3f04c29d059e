"""Assign surrogate keys to bookings. A full build is a load into an empty warehouse."""

from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookspark.functions.bookings import total_stays
from bookspark.operators.lookup import Lookup, left_join_stored, join_null_safe
from bookspark.operators.running_totals import RunningTotal, with_running_totals
from bookspark.schema import BOOKING_TYPES
from bookspark.session import run_concurrently
from bookspark.sources.scratch import checkpoint_table
from bookspark.warehouse.model import (
    DATE_DIM,
    DIMENSIONS,
    FACT_ID_COLUMNS,
    FACT_MEASURES,
    FACT_PARTITION_COLUMNS,
    Dimension,
    fact_partition_exprs,
)


def collect_dimension_keys(bookings_df: DataFrame) -> dict[str, DataFrame]:
    """Return each dimension table's natural keys with their minimum ``booking_id``, in one scan.

    Extending a dimension with these rows gives the same result as using all bookings.
    """
    natural_keys = [dimension.key for dimension in DIMENSIONS]
    table_name = F.coalesce(
        *(F.when(F.grouping(dim.key[0]) == 0, dim.table) for dim in DIMENSIONS)
    )
    grouped = bookings_df.groupingSets(natural_keys, *chain(*natural_keys))
    keys_df = checkpoint_table(
        grouped.agg(table_name.alias("table"), F.min("booking_id").alias("booking_id"))
    )
    return {
        dim.table: keys_df.filter(F.col("table") == dim.table) for dim in DIMENSIONS
    }


def extend_dimension(
    dimension: Dimension, bookings_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the existing members unchanged, plus new natural keys with the next surrogate keys."""
    keys_df = bookings_df.groupBy(*dimension.key).agg(
        F.zeroifnull(F.expr(dimension.first_seen)).alias("first_seen"),
        F.lit(1).alias("one"),
    )
    max_id = 0
    if existing_df is not None:
        joined_df = join_null_safe(
            keys_df, _build_surrogate_key_lookup(dimension, existing_df), dimension.key
        )
        keys_df = joined_df.filter(F.isnull(dimension.id)).drop(dimension.id)
        max_id = existing_df.agg(F.zeroifnull(F.max(dimension.id))).first()[0]

    numbered_df = with_running_totals(
        checkpoint_table(keys_df),
        [F.col("first_seen")],
        [RunningTotal("earlier", "one")],
    )
    dimension_df = numbered_df.select(
        (F.col("earlier") + max_id + 1).alias(dimension.id), *dimension.key
    )
    if existing_df is not None:
        dimension_df = existing_df.unionByName(dimension_df, allowMissingColumns=True)
    return dimension_df.withColumns(dimension.attributes())


def build_facts(
    bookings_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build exactly one fact row per booking. Foreign keys are null where no member matches."""
    lookups = run_concurrently(
        bookings_df.sparkSession,
        [
            partial(
                Lookup,
                _build_surrogate_key_lookup(dimension, dimensions[dimension.table]),
                dimension.key,
            )
            for dimension in DIMENSIONS
        ],
    )
    for lookup in lookups:
        bookings_df = lookup.attach(bookings_df)
    measure_exprs = [
        f"cast({name} AS {BOOKING_TYPES[name]}) AS {name}" for name in FACT_MEASURES
    ]
    return bookings_df.selectExpr(*FACT_ID_COLUMNS, *measure_exprs).withColumn(
        "total_stays", total_stays()
    )


def classify_merge_actions(existing_df: DataFrame, bookings_df: DataFrame) -> Lookup:
    """Map each booking id to an ``action``: ``replaced`` if its fact exists, else ``inserted``."""
    existing_ids_df = existing_df.select(
        "booking_id", F.lit("replaced").alias("action")
    ).distinct()
    actions_df = (
        bookings_df.select("booking_id")
        .distinct()
        .join(existing_ids_df, "booking_id", "left")
    )
    return Lookup(actions_df.fillna({"action": "inserted"}), ["booking_id"])


def upsert_facts(
    existing_df: DataFrame,
    bookings_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    actions: Lookup,
) -> DataFrame:
    """Upsert facts by ``booking_id``, replacing all matching rows and keeping the rest.

    Existing facts are shuffled only if there are too many replaced ids to broadcast.
    """
    replaced_ids = Lookup(actions.table.filter("action = 'replaced'"), actions.keys)
    retained_df = (
        replaced_ids.attach(existing_df).filter("action IS NULL").drop("action")
    )
    retained_df = retained_df.withColumn("total_stays", total_stays())
    return build_facts(bookings_df, dimensions).unionByName(
        retained_df, allowMissingColumns=True
    )


def rebalance_by_arrival_month(facts_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Add the partition columns and rebalance on them so late bookings do not create small files.

    Unlike a plain repartition, rebalancing splits a skewed month across as many tasks as needed.
    """
    months_df = dates_df.withColumns(fact_partition_exprs()).select(
        DATE_DIM.id, *FACT_PARTITION_COLUMNS
    )
    joined_df = left_join_stored(facts_df, months_df, DATE_DIM.id).select(
        *facts_df.columns, *FACT_PARTITION_COLUMNS
    )
    return joined_df.fillna(0, list(FACT_PARTITION_COLUMNS)).hint(
        "rebalance", *FACT_PARTITION_COLUMNS
    )


def _build_surrogate_key_lookup(
    dimension: Dimension, dimension_df: DataFrame
) -> DataFrame:
    """Map each natural key to one surrogate key, the smallest if an older load left duplicates."""
    return dimension_df.groupBy(*dimension.key).agg(
        F.min(dimension.id).alias(dimension.id)
    )
