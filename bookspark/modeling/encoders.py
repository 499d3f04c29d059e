"""Scaling, target encoding and one-hot encoding, fitted on training data and applied to any split."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookspark.functions.numbers import constant_map
from bookspark.functions.text import sanitize_name, fill_null_with_nan
from bookspark.operators.lookup import Lookup
from bookspark.operators.reshape import cast_array, item_at_position, melt
from bookspark.schema import LABEL_COLUMN, quoted
from bookspark.session import run_concurrently
from bookspark.sources.scratch import checkpoint_table

# Row count at which a category's own rate and the global prior have equal weight.
SMOOTHING = 20

PLAIN_SEPARATORS = "_ -/"


def count_category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows`` and ``positives`` per ``source`` column and ``value`` (cast to string)."""
    return (
        melt(df, cast_array(columns, "string"), keep=[LABEL_COLUMN])
        .groupBy("position", "value")
        .agg(F.count("*").alias("rows"), F.sum(LABEL_COLUMN).alias("positives"))
        .select(item_at_position(columns).alias("source"), "value", "rows", "positives")
        .filter(F.lit(bool(columns)))
    )


def indicator_name(source: Column, value: Column) -> Column:
    """Build the one-hot indicator name for a value of a source column."""
    return sanitize_name(F.concat(source, F.lit("_"), fill_null_with_nan(value)))


def count_indicators(levels_df: DataFrame) -> DataFrame:
    """Aggregate category level counts into ``rows`` and ``positives`` per ``feature_name``."""
    feature_name = indicator_name(F.col("source"), F.col("value")).alias("feature_name")
    sums = [F.sum(column).alias(column) for column in ("rows", "positives")]
    return levels_df.groupBy("source", feature_name).agg(*sums)


def with_active_indicators(
    df: DataFrame, train_df: DataFrame, source_cols: Sequence[str]
) -> DataFrame:
    """Add ``active_features`` (each row's active indicators) and ``feature_count``.

    The indicator vocabulary comes from ``train_df``. It stays in a DataFrame, so it can be any size.
    """
    indicators_df = count_indicators(count_category_levels(train_df, source_cols))
    vocabulary = Lookup(
        indicators_df.select("source", "feature_name", "rows"),
        ["source", "feature_name"],
    )
    for source in source_cols:
        feature_name = indicator_name(F.lit(source), F.col(quoted(source)))
        joined_df = vocabulary.attach(
            df.withColumns({"source": F.lit(source), "feature_name": feature_name})
        )
        active_feature = F.when(F.isnotnull("rows"), F.col("feature_name"))
        df = joined_df.withColumn(f"_active_{source}", active_feature).drop(
            *vocabulary.table.columns
        )
    active_cols = [f"_active_{source}" for source in source_cols]
    output_cols = {
        "active_features": F.concat_ws(",", *map(quoted, active_cols)),
        "feature_count": F.lit(vocabulary.table.count()),
    }
    return df.withColumns(output_cols).drop(*active_cols)


@dataclass(frozen=True)
class Scaler:
    """Standardize columns using their training mean and population standard deviation.

    Both statistics are None for a column with no non-null training values.
    """

    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute the statistics for all columns in one scan, ignoring nulls."""
        is_constant = F.min("value") == F.max("value")
        stats_df = (
            melt(train_df, cast_array(columns, "double"))
            .dropna()
            .groupBy("position")
            .agg(
                F.when(is_constant, F.min("value")).otherwise(F.avg("value")),
                F.when(is_constant, 0.0).otherwise(F.stddev_pop("value")),
            )
        )
        means = dict.fromkeys(columns)
        stddevs = dict.fromkeys(columns)
        for position, mean, stddev in stats_df.collect():
            means[columns[position]], stddevs[columns[position]] = mean, stddev
        return cls(means, stddevs)

    def scaled(self) -> dict[str, Column]:
        """Return ``<column>_scaled`` expressions. Columns constant in training are only centered."""
        return {f"{name}_scaled": self._scale(name) for name in self.means}

    def _scale(self, name: str) -> Column:
        if self.means[name] is None:
            return F.lit(None).cast("double")
        divisor = self.deviations[name] or 1.0
        return F.expr(
            f"(double({quoted(name)}) - {self.means[name]!r}D) / {divisor!r}D"
        )


@dataclass(frozen=True)
class TargetEncoder:
    """Encode each category as its training cancellation rate, smoothed toward the global ``prior``.

    Hotel and agent cardinality grows with the data, so ``mapping`` stays a distributed table of
    ``source``, ``value`` (as a string), ``rows``, ``positives`` and ``encoded``.
    """

    names: Sequence[str]
    prior: float | None
    varying: Sequence[str]
    mapping: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], smoothing: float = SMOOTHING
    ) -> "TargetEncoder":
        """Fit all columns in one scan, treating null as its own category."""
        return cls.from_levels(
            checkpoint_table(count_category_levels(train_df, columns)),
            columns,
            smoothing,
        )

    @classmethod
    def from_levels(
        cls, levels_df: DataFrame, columns: Sequence[str], smoothing: float = SMOOTHING
    ) -> "TargetEncoder":
        """Fit ``columns`` from materialized ``count_category_levels`` output, ignoring any others."""
        counts_df = levels_df.filter(F.col("source").isin(*columns))
        prior = counts_df.agg(F.sum("positives") / F.sum("rows")).first()[0]
        weighted_prior = smoothing * F.lit(prior).cast("double")
        mapping_df = counts_df.withColumn(
            "encoded",
            (F.col("positives") + weighted_prior) / (F.col("rows") + smoothing),
        )
        has_variance = dict(
            mapping_df.groupBy("source")
            .agg(F.min("encoded") < F.max("encoded"))
            .collect()
        )
        return cls(
            list(columns),
            prior,
            [name for name in columns if has_variance.get(name)],
            mapping_df,
        )

    def encode(self, df: DataFrame, row_key: str = "booking_id") -> DataFrame:
        """Add ``<column>_target_encoded`` for each column; unseen categories get the prior."""
        lookups = run_concurrently(
            df.sparkSession, [partial(self._lookup, df, name) for name in self.names]
        )
        for lookup in lookups:
            df = lookup.attach(df, row_key)
        output_cols = [f"{name}_target_encoded" for name in self.names]
        return df.withColumns(
            {name: F.coalesce(name, F.lit(self.prior)) for name in output_cols}
        )

    def _lookup(self, df: DataFrame, name: str) -> Lookup:
        # Stored tables may have downcast an integer join key, so compare it as bigint.
        data_type = dict(df.dtypes)[name]
        join_key = F.col("value").cast(
            "bigint" if data_type.endswith("int") else data_type
        )
        lookup_df = self.mapping.filter(F.col("source") == name).select(
            join_key.alias(name), F.col("encoded").alias(f"{name}_target_encoded")
        )
        return Lookup(lookup_df, [name])


@dataclass(frozen=True)
class OneHotEncoder:
    """Map each source column to the sorted indicator names seen in training.

    Each indicator becomes a column of the processed table. Raw category values are never collected
    to the driver.
    """

    indicators: Mapping[str, Sequence[str]]

    @classmethod
    def from_levels(
        cls, levels_df: DataFrame, columns: Sequence[str]
    ) -> "OneHotEncoder":
        """Fit ``columns`` from ``count_category_levels`` output, ignoring any others."""
        indicators_df = count_indicators(
            levels_df.filter(F.col("source").isin(*columns))
        )
        indicators = {name: [] for name in columns}
        for source, indicator in sorted(
            indicators_df.select("source", "feature_name").collect()
        ):
            indicators[source].append(indicator)
        return cls(indicators)

    @property
    def indicator_count(self) -> int:
        """The total number of indicators across all columns."""
        return sum(map(len, self.indicators.values()))

    def active_position(self, source: str) -> Column:
        """Return the index of each row's active indicator in ``indicators[source]``, or null if none.

        Most values match their indicator name's suffix, either exactly or with one kind of
        separator in place of underscores. These are looked up directly; only the rest are sanitized.
        """
        names = self.indicators[source]
        value = fill_null_with_nan(F.col(quoted(source)))
        index_by_suffix = {
            name.removeprefix(f"{source}_"): index for index, name in enumerate(names)
        }
        index_by_raw_value = {
            suffix.replace("_", separator): index
            for suffix, index in index_by_suffix.items()
            if suffix != names[index] and "__" not in suffix
            for separator in PLAIN_SEPARATORS
        }
        index_by_name = constant_map(
            {name: index for index, name in enumerate(names)}, "int"
        )
        sanitized_name = indicator_name(F.lit(source), value)
        return F.coalesce(
            constant_map(index_by_raw_value, "int")[value],
            index_by_name[sanitized_name],
        )
