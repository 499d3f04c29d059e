"""Warehouse integrity constraints. Files cannot enforce them, so violations are counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookspark.errors import IntegrityError
from bookspark.operators.lookup import left_join_stored
from bookspark.operators.reshape import cast_array, melt, unpivot_metrics, union_all
from bookspark.schema import LABEL_COLUMN
from bookspark.warehouse.model import (
    DIMENSIONS,
    FACT_ID_COLUMNS,
    FACT_TABLE,
    Dimension,
    Warehouse,
)


def orphan_facts(warehouse: Warehouse) -> DataFrame:
    """Return facts excluded from the analysis view, flagging each failed dimension lookup."""
    facts_df, flag_columns = warehouse.facts, []
    for dimension in DIMENSIONS:
        flag_columns.append(dimension.id.replace("_id", "_missing"))
        dimension_ids_df = warehouse.tables[dimension.table].select(dimension.id)
        facts_df = left_join_stored(
            facts_df,
            dimension_ids_df.withColumn(flag_columns[-1], F.lit(False)),
            dimension.id,
        )
    return (
        facts_df.fillna(True, flag_columns)
        .filter(" OR ".join(flag_columns))
        .select(*FACT_ID_COLUMNS, *flag_columns)
    )


def constraint_violations(warehouse: Warehouse) -> DataFrame:
    """Return the ``violation_count`` of each primary, natural, foreign key and not-null check."""
    table_metrics = [(FACT_TABLE, _compute_fact_metrics(warehouse))]
    for dimension in DIMENSIONS:
        dimension_df = warehouse.tables[dimension.table]
        table_metrics.append(
            (dimension.table, _compute_dimension_metrics(dimension, dimension_df))
        )
    return union_all(
        unpivot_metrics(metrics_df).selectExpr(
            f"'{table}' AS table_name", "metric AS rule", "value AS violation_count"
        )
        for table, metrics_df in table_metrics
    )


def require_sound(warehouse: Warehouse) -> None:
    """Raise ``IntegrityError`` listing the violated constraints, if there are any."""
    violations = (
        constraint_violations(warehouse).filter("violation_count > 0").collect()
    )
    if violations:
        details = "; ".join(
            f"{table} {rule} ({count} rows)" for table, rule, count in violations
        )
        raise IntegrityError(f"The warehouse breaks its rules: {details}")


def _compute_dimension_metrics(
    dimension: Dimension, dimension_df: DataFrame
) -> DataFrame:
    return dimension_df.agg(
        _count_duplicates(dimension.id).alias("primary_key"),
        _count_duplicates(*dimension.key).alias("natural_key"),
        *map(_count_nulls, dimension.required),
    )


def _compute_fact_metrics(warehouse: Warehouse) -> DataFrame:
    """Count all fact table violations in one scan, pre-aggregating values to avoid join skew."""
    checked_columns = [*FACT_ID_COLUMNS, LABEL_COLUMN]
    values_df = melt(warehouse.facts, cast_array(checked_columns, "bigint"))
    value_counts_df = values_df.groupBy("position", "value").count()
    dimension_ids_df = union_all(
        warehouse.tables[dimension.table].selectExpr(
            f"{checked_columns.index(dimension.id)} AS position",
            f"{dimension.id} AS value",
            "true AS known",
        )
        for dimension in DIMENSIONS
    )

    def count_violations(
        name: str, condition: str = "true", count_expr: str = "count"
    ) -> Column:
        predicate = f"position = {checked_columns.index(name)} AND {condition}"
        return F.zeroifnull(F.expr(f"sum({count_expr}) FILTER (WHERE {predicate})"))

    is_orphan = "value IS NOT NULL AND known IS NULL"
    return value_counts_df.join(
        dimension_ids_df.distinct(), ["position", "value"], "left"
    ).agg(
        count_violations("booking_id", count_expr="count - 1").alias("primary_key"),
        *(
            count_violations(name, "value IS NULL").alias(f"not_null:{name}")
            for name in checked_columns[1:]
        ),
        *(
            count_violations(name, is_orphan).alias(f"foreign_key:{name}")
            for name in FACT_ID_COLUMNS[1:]
        ),
    )


def _count_duplicates(*columns: str) -> Column:
    """Count rows beyond the first per key. Wrapping in a struct makes null count as a value."""
    return F.count("*") - F.count_distinct(F.struct(*columns))


def _count_nulls(name: str) -> Column:
    return F.count_if(F.isnull(name)).alias(f"not_null:{name}")
