"""Fitted preprocessing pipeline that converts booking columns into numeric model features."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookspark.modeling.encoders import (
    OneHotEncoder,
    Scaler,
    TargetEncoder,
    count_category_levels,
)
from bookspark.modeling.split import SPLIT_COLUMN
from bookspark.operators.reshape import fill_missing_positions, item_at_position
from bookspark.quality.profile import value_counts
from bookspark.schema import (
    EXPORT_TYPES,
    LABEL_COLUMN,
    OUTCOME_COLUMNS,
    numeric_columns,
    quoted,
    text_columns,
)
from bookspark.session import WIDE_ROW_DEFAULTS, apply_defaults, run_concurrently
from bookspark.sources import files
from bookspark.sources.scratch import checkpoint_table
from bookspark.sources.tables import read_table, write_table

# Categorical columns whose cardinality is too high for one-hot encoding.
TARGET_ENCODED = ("country", "agent", "hotel", "customer_group_key")

EXCLUDED_COLUMNS = (
    "booking_id",
    "export_booking_id",
    "row_id",
    SPLIT_COLUMN,
    LABEL_COLUMN,
    *OUTCOME_COLUMNS,
)


@dataclass(frozen=True)
class InputRoles:
    """Model input columns, grouped by how they are preprocessed."""

    numeric: Sequence[str]
    target_encoded: Sequence[str]
    one_hot: Sequence[str]

    @classmethod
    def of(cls, features_df: DataFrame) -> "InputRoles":
        """Infer roles from the schema, excluding IDs, the label and columns that leak it."""
        remaining_df = features_df.drop(*EXCLUDED_COLUMNS, *TARGET_ENCODED)
        boolean_columns = [
            name for name, data_type in remaining_df.dtypes if data_type == "boolean"
        ]
        return cls(
            numeric=numeric_columns(remaining_df) + boolean_columns,
            target_encoded=[
                name for name in TARGET_ENCODED if name in features_df.columns
            ],
            one_hot=text_columns(remaining_df),
        )

    @property
    def names(self) -> list[str]:
        """All input column names."""
        return [*self.numeric, *self.target_encoded, *self.one_hot]

    def is_complete(self) -> Column:
        """Check that no numeric input is null. Categorical nulls count as their own level."""
        conditions = [f"{quoted(name)} IS NOT NULL" for name in self.numeric]
        return F.expr(" AND ".join(conditions) or "true")


_PLAIN_COLUMNS = [
    name for name in EXPORT_TYPES if name not in EXCLUDED_COLUMNS + TARGET_ENCODED
]

# Raw booking inputs, before any feature engineering.
PLAIN_INPUTS = InputRoles(
    numeric=[name for name in _PLAIN_COLUMNS if EXPORT_TYPES[name] != "string"],
    target_encoded=TARGET_ENCODED,
    one_hot=[name for name in _PLAIN_COLUMNS if EXPORT_TYPES[name] == "string"],
)


def category_cardinality(train_df: DataFrame, roles: InputRoles) -> DataFrame:
    """Return the distinct count (including null) and encoding of each categorical column."""
    encodings = dict.fromkeys(roles.target_encoded, "target")
    encodings |= dict.fromkeys(roles.one_hot, "one_hot")
    counts_df = value_counts(train_df, list(encodings)).groupBy("position").count()
    report_df = fill_missing_positions(counts_df, len(encodings)).select(
        item_at_position(encodings).alias("feature_name"),
        F.zeroifnull("count").alias("n_unique"),
        item_at_position(encodings.values()).alias("encoding"),
    )
    return report_df.orderBy(F.desc("n_unique"), "feature_name")


@dataclass(frozen=True)
class Feature:
    """An output feature, its source column, and whether it varies in the training set.

    ``column`` equals ``name`` unless an earlier feature differs from it only in case. Spark
    resolves column names case-insensitively, so it then gets a suffix such as ``__2``.
    """

    name: str
    column: str
    source: str
    varies: bool


@dataclass(frozen=True)
class Preprocessor:
    """A scaler and encoders fitted on the same training set."""

    scaler: Scaler
    target: TargetEncoder
    one_hot: OneHotEncoder

    @classmethod
    def fit(cls, train_df: DataFrame, roles: InputRoles) -> "Preprocessor":
        """Fit in two concurrent scans: one for numeric columns and one for categorical columns."""
        spark = train_df.sparkSession

        def fit_encoders() -> list:
            levels_df = checkpoint_table(
                count_category_levels(train_df, [*roles.target_encoded, *roles.one_hot])
            )
            fit_tasks = [
                partial(TargetEncoder.from_levels, levels_df, roles.target_encoded),
                partial(OneHotEncoder.from_levels, levels_df, roles.one_hot),
            ]
            return run_concurrently(spark, fit_tasks)

        scaler, encoders = run_concurrently(
            spark, [partial(Scaler.fit, train_df, roles.numeric), fit_encoders]
        )
        return cls(scaler, *encoders)

    @property
    def roles(self) -> InputRoles:
        """The input columns this preprocessor requires."""
        return InputRoles(
            list(self.scaler.means), self.target.names, list(self.one_hot.indicators)
        )

    @cached_property
    def features(self) -> list[Feature]:
        """All output features in column order: scaled, target-encoded, then one-hot."""
        specs = [
            (f"{source}_scaled", source, bool(stddev))
            for source, stddev in self.scaler.deviations.items()
        ]
        specs += [
            (f"{source}_target_encoded", source, source in self.target.varying)
            for source in self.target.names
        ]
        specs += [
            (name, source, len(names) > 1)
            for source, names in self.one_hot.indicators.items()
            for name in names
        ]
        columns = deduplicate_names(name for name, _, _ in specs)
        return [
            Feature(name, column, source, varies)
            for column, (name, source, varies) in zip(columns, specs)
        ]

    @property
    def kept(self) -> list[Feature]:
        """The features that are not constant in the training set."""
        return [feature for feature in self.features if feature.varies]

    def transform(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Return ``passthrough_columns`` (the first is the row key) and all non-constant features."""
        apply_defaults(df.sparkSession, WIDE_ROW_DEFAULTS)
        indicators = self.one_hot.indicators
        active_positions = {
            f"_active_{name}": self.one_hot.active_position(name) for name in indicators
        }
        encoded_df = self.target.encode(df, row_key=passthrough_columns[0]).withColumns(
            self.scaler.scaled() | active_positions
        )

        def build_feature_sql(feature: Feature) -> str:
            if feature.source not in indicators:
                return quoted(feature.name)
            active_column = quoted(f"_active_{feature.source}")
            return f"tinyint({active_column} <=> {indicators[feature.source].index(feature.name)})"

        columns = {name: name for name in passthrough_columns} | {
            f.column: build_feature_sql(f) for f in self.kept
        }
        return encoded_df.selectExpr(
            *(f"{sql} AS {quoted(name)}" for name, sql in columns.items())
        )

    def save(self, directory: str) -> None:
        """Save the fitted state so that new data is transformed exactly like the training set."""
        spark = self.target.mapping.sparkSession
        write_table(self.target.mapping, directory, "target_encoding")
        params = {
            "scaler": asdict(self.scaler),
            "target": {
                key: getattr(self.target, key) for key in ("names", "prior", "varying")
            },
            "one_hot": asdict(self.one_hot),
        }
        files.write_text(
            spark, f"{directory}/recipe.json", json.dumps(params, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Preprocessor":
        """Load a preprocessor written by ``save``."""
        mapping_df = read_table(spark, directory, "target_encoding")
        params = json.loads(files.read_text(spark, f"{directory}/recipe.json"))
        return cls(
            Scaler(**params["scaler"]),
            TargetEncoder(**params["target"], mapping=mapping_df),
            OneHotEncoder(**params["one_hot"]),
        )


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Return the names in order, adding a numeric suffix to case-insensitive duplicates."""
    seen: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}__{suffix}"
        seen[candidate.lower()] = candidate
    return list(seen.values())
