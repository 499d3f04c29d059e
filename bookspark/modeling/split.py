"""Deterministic 70/20/10 stratified split with exact proportions in each label class.

Each class is ordered by a seeded MD5 hash of the booking ID. Instead of numbering the rows, the
split finds the two boundary rows per class at which validation and test begin. Assigning a split
is then a simple comparison, which needs no shuffle and works on any table with an ID and a label.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookspark.errors import IntegrityError
from bookspark.functions.bookings import has_valid_label
from bookspark.operators.order_statistics import OrderStatistics
from bookspark.operators.reshape import fill_missing_positions, item_at_position, melt
from bookspark.schema import LABEL_COLUMN, quoted
from bookspark.warehouse.summaries import booking_figures

SEED = 42
SPLIT_COLUMN = "dataset_split"
SPLITS = TRAIN, VALIDATION, TEST = ("train", "validation", "test")

# Cumulative fraction of each class at which the validation and test splits start.
SPLIT_START_FRACTIONS = {VALIDATION: Fraction(7, 10), TEST: Fraction(9, 10)}

# A double can represent at most 13 hexadecimal digits exactly.
PREFIX_DIGITS = 13


@dataclass(frozen=True)
class StratifiedSplit:
    """The digest and booking ID at which validation and test begin for each label."""

    borders: Mapping[tuple[int, str], tuple[str, int]]
    seed: int = SEED

    @classmethod
    def fit(cls, bookings: DataFrame, seed: int = SEED) -> "StratifiedSplit":
        """Compute the split boundaries. IDs must be unique and labels must be 0 or 1.

        Digests are uniformly distributed, so each boundary is close to its expected value.
        ``OrderStatistics`` bins are narrowest near zero, so centering on that value finds the
        boundary in two scans.
        """
        hashed_df = bookings.select(
            "booking_id", LABEL_COLUMN, _salted_digest(f"{seed}:").alias("digest")
        )
        offsets = {
            (label, name): F.when(
                F.col(LABEL_COLUMN) == label, F.col("prefix") - _expected_prefix(name)
            )
            for label in (0, 1)
            for name in SPLIT_START_FRACTIONS
        }
        stats = OrderStatistics(
            hashed_df.withColumn("prefix", _digest_prefix(F.col("digest"))),
            offsets | {"invalid": F.when(~has_valid_label(), 0)},
        )
        if invalid_count := stats.count("invalid"):
            raise IntegrityError(
                f"{LABEL_COLUMN} is not 0 or 1 in {invalid_count} bookings"
            )
        positions = {
            (label, name): [int(SPLIT_START_FRACTIONS[name] * class_size)]
            for label, name in offsets
            if (class_size := stats.count((label, name)))
        }
        boundaries = dict.fromkeys(offsets, ("", 0))
        for (label, name), (tie,) in stats.ties_at(positions).items():
            boundaries[label, name] = _find_split_boundary(
                hashed_df.filter(F.col(LABEL_COLUMN) == label),
                prefix=int(tie.value) + _expected_prefix(name),
                skip=positions[label, name][0] - tie.before,
            )
        return cls(boundaries, seed)

    def assign(self, bookings: DataFrame) -> DataFrame:
        """Add the ``dataset_split`` column."""
        sort_key = F.struct(
            _salted_digest(f"{self.seed}:"), F.col("booking_id").cast("bigint")
        )

        def is_before_split(name: str) -> Column:
            negative_boundary, positive_boundary = (
                "struct('{}', {}L)".format(*self.borders[n, name]) for n in (0, 1)
            )
            return sort_key < F.expr(
                f"if({LABEL_COLUMN} = 1, {positive_boundary}, {negative_boundary})"
            )

        split_expr = F.when(is_before_split(VALIDATION), TRAIN).when(
            is_before_split(TEST), VALIDATION
        )
        return bookings.withColumn(SPLIT_COLUMN, split_expr.otherwise(TEST))


def with_split(bookings: DataFrame) -> DataFrame:
    """Fit the split on ``bookings`` and add the ``dataset_split`` column."""
    return StratifiedSplit.fit(bookings).assign(bookings)


def filter_train_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows assigned to the training split."""
    return split_df.filter(F.col(SPLIT_COLUMN) == TRAIN)


def split_balance(split_df: DataFrame) -> DataFrame:
    """Return the row count, share of bookings and cancellation rate of each split."""
    share = F.expr("booking_count / sum(booking_count) OVER ()")
    metrics_df = split_df.groupBy(SPLIT_COLUMN).agg(*booking_figures())
    return metrics_df.select(
        *metrics_df.columns[:2], share.alias("booking_share"), *metrics_df.columns[2:]
    )


def count_nulls_by_split(split_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's nulls per split. A column passes if it has no nulls in any split."""
    null_checks = [f"isnull({quoted(name)})" for name in columns]
    incomplete_df = split_df.filter(" OR ".join(null_checks))
    counts_df = (
        melt(
            incomplete_df,
            F.expr(f"array({', '.join(null_checks)})"),
            keep=[SPLIT_COLUMN],
        )
        .filter("value")
        .groupBy("position")
        .agg(*(F.count_if(F.col(SPLIT_COLUMN) == name).alias(name) for name in SPLITS))
    )
    return fill_missing_positions(counts_df, len(columns)).select(
        item_at_position(columns).alias("feature_name"),
        *(F.zeroifnull(name).alias(f"{name}_missing") for name in SPLITS),
        F.isnull(TRAIN).alias("passed"),
    )


def deterministic_sample(
    bookings: DataFrame, size: int = 30_000, seed: int = SEED
) -> DataFrame:
    """Return the ``size`` rows with the smallest seeded ID digests, regardless of input order.

    A histogram of the digests gives a cutoff for filtering first. Without it, every task would
    send ``size`` candidates to the single task that applies the global limit.
    """
    digest = _salted_digest(f"sample:{seed}:")
    cutoff = OrderStatistics(bookings, {"prefix": _digest_prefix(digest)}).ceiling(
        "prefix", size
    )
    return (
        bookings.filter(_digest_prefix(digest) <= cutoff)
        .orderBy(digest, "booking_id")
        .limit(size)
    )


def _salted_digest(salt: str) -> Column:
    return F.md5(F.concat(F.lit(salt), F.col("booking_id").cast("string")))


def _digest_prefix(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, PREFIX_DIGITS), 16, 10).cast("bigint")


def _expected_prefix(name: str) -> int:
    return int(SPLIT_START_FRACTIONS[name] * 16**PREFIX_DIGITS)


def _find_split_boundary(members: DataFrame, prefix: int, skip: int) -> tuple[str, int]:
    """Return the boundary sort key after the first ``skip`` class rows with this digest prefix."""
    hex_prefix = f"{prefix:0{PREFIX_DIGITS}x}"
    if not skip:
        # The prefix alone sorts just before every digest that starts with it.
        return hex_prefix, 0
    matching_df = members.filter(F.col("digest").startswith(hex_prefix)).select(
        "digest", "booking_id"
    )
    return tuple(matching_df.orderBy("digest", "booking_id").offset(skip).first())
