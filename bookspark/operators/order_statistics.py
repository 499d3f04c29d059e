"""Exact quantiles and rank scores without sorting or shuffling the rows.

Spark's exact ``percentile`` collects every distinct value in one task, and a global ``rank``
collects every row. This module iteratively refines a histogram instead. The first pass counts
the values in logarithmic bins about 2% wide. Each later pass subdivides only the bins that
contain a requested position, until those bins contain a single distinct value.

Each pass is a scan with map-side aggregation. Its result size is bounded by the constants below,
not by the data, and duplicates only increment a count, so ties and skew add no cost. Small
integers take one pass, prices two, and any finite doubles at most six.
"""

import copy
import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookspark.operators.reshape import melt

BINS_PER_OCTAVE = 32
MIN_EXPONENT = -1075
PARTS_PER_CELL = 4096
LISTED_CELL_ROWS = 16_384

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

Name = Hashable

BIN_DTYPE = np.dtype([("low", "f8"), ("high", "f8"), ("count", "i8")])


@dataclass(frozen=True)
class TieGroup:
    """A value, with the number of smaller values and the number of times it occurs."""

    value: float
    before: int
    count: int


@dataclass(frozen=True)
class RankScale:
    """A scoring scale starting at 1, defined by the minimum value for each higher score."""

    thresholds: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """Return the score of each value; nulls stay null."""
        increments = [(value >= threshold).cast("int") for threshold in self.thresholds]
        return sum(increments, F.when(value.isNotNull(), 1))


class OrderStatistics:
    """Order statistics for one or more measures, computed in shared passes over a table.

    Nulls and non-finite values are ignored. ``weight`` is an optional frequency weight for each
    row. The table is scanned several times, so it must be stored or checkpointed if its values
    come from floating-point aggregates.
    """

    def __init__(
        self,
        df: DataFrame,
        measures: Mapping[Name, Column],
        weight: Column | None = None,
    ):
        self._slots = {name: f"measure_{index}" for index, name in enumerate(measures)}
        self._rows = df.select(
            *(
                value.cast("double").alias(self._slots[name])
                for name, value in measures.items()
            ),
            (F.lit(1) if weight is None else weight).alias("weight"),
        )
        magnitude_sql = (
            f"floor((log2(abs(value)) - {MIN_EXPONENT}) * {BINS_PER_OCTAVE})"
        )
        histograms = self._count_cells(
            list(self._slots.values()), f"sign(value) * {magnitude_sql}"
        )
        self._cells = dict(zip(measures, histograms))

    def count(self, name: Name) -> int:
        """Return the number of values in a measure."""
        return int(self._cells[name]["count"].sum())

    def maximum(self, name: Name) -> float | None:
        """Return the maximum of a measure, or None if it is empty."""
        return float(self._cells[name]["high"][-1]) if self.count(name) else None

    def ceiling(self, name: Name, position: int) -> float:
        """Return a close upper bound on the value at ``position``, without another pass."""
        bins = self._cells[name]
        upper_bounds = bins["high"][bins["count"].cumsum() > position]
        return float(upper_bounds[0]) if len(upper_bounds) else math.inf

    def ties_at(
        self, positions: Mapping[Name, Sequence[int]]
    ) -> dict[Name, list[TieGroup]]:
        """Return the tie groups at the given 0-based positions in each measure's sort order."""

        def find_containing_bins(name: Name) -> np.ndarray:
            cumulative_counts = self._cells[name]["count"].cumsum()
            return np.searchsorted(cumulative_counts, positions[name], side="right")

        self._narrow(positions, find_containing_bins)
        return {
            name: [self._tie(name, index) for index in find_containing_bins(name)]
            for name in positions
        }

    def counts_below(self, name: Name, limits: Sequence[float]) -> list[int]:
        """Count the values strictly below each limit."""

        def find_spanning_bins(name: Name) -> list[int]:
            low = self._cells[name]["low"]
            high = self._cells[name]["high"]
            return [
                i
                for limit in limits
                for i in np.flatnonzero((low < limit) & (limit <= high))
            ]

        self._narrow([name], find_spanning_bins)
        bins = self._cells[name]
        return [int(bins["count"][bins["high"] < limit].sum()) for limit in limits]

    def interpolate(
        self, positions: Mapping[Name, Sequence[Fraction]]
    ) -> dict[Name, list[float]]:
        """Linearly interpolate each measure at the given 0-based fractional positions."""
        adjacent_positions = {
            name: [*map(math.floor, requested), *map(math.ceil, requested)]
            for name, requested in positions.items()
        }
        return {
            name: [
                lower.value + (upper.value - lower.value) * float(position % 1)
                for position, lower, upper in zip(
                    positions[name], ties, ties[len(positions[name]) :]
                )
            ]
            for name, ties in self.ties_at(adjacent_positions).items()
        }

    def quantiles(
        self, probabilities: Sequence[Fraction]
    ) -> dict[Name, list[float | None]]:
        """Return linearly interpolated quantiles for each measure; None values if it is empty."""
        results = self.interpolate(
            {
                name: [p * (n - 1) for p in probabilities]
                for name, n in self._filled().items()
            }
        )
        return {
            name: results.get(name, [None] * len(probabilities)) for name in self._cells
        }

    def rank_scales(self, levels: int = 5) -> dict[Name, RankScale]:
        """Build the scale ``ceil(levels * rank / n)`` per measure, using the average rank for ties.

        The score is monotonic in the value, so a few thresholds replace a full ranking.
        """
        steps = range(1, levels)
        counts = self._filled()
        boundaries = self.ties_at(
            {name: [step * n // levels for step in steps] for name, n in counts.items()}
        )

        def compute_threshold(name: Name, step: int, tie: TieGroup) -> float:
            mean_rank = tie.before + Fraction(tie.count + 1, 2)
            reaches_next_level = levels * mean_rank > step * counts[name]
            return (
                tie.value if reaches_next_level else math.nextafter(tie.value, math.inf)
            )

        return {
            name: RankScale(
                tuple(
                    compute_threshold(name, step, tie)
                    for step, tie in zip(steps, boundaries.get(name, []))
                )
            )
            for name in self._cells
        }

    def locate(self, probabilities: Mapping[Name, Sequence[Fraction]]) -> None:
        """Refine each measure's histogram at its own probabilities, in shared passes.

        Quantiles and rank scale thresholds at those probabilities then need no further pass.
        """
        counts = self._filled()
        self.interpolate(
            {
                name: [p * (n - 1) for p in probabilities.get(name, ())]
                for name, n in counts.items()
            }
        )

    def only(self, names: Iterable[Name]) -> "OrderStatistics":
        """Return a copy restricted to the given measures, reusing their refined histograms."""
        subset = copy.copy(self)
        subset._cells = {name: self._cells[name] for name in names}
        return subset

    def _filled(self) -> dict[Name, int]:
        return {name: self.count(name) for name in self._cells if self.count(name)}

    def _tie(self, name: Name, index: int) -> TieGroup:
        bins = self._cells[name]
        count_below = bins["count"][:index].sum()
        return TieGroup(
            float(bins["low"][index]), int(count_below), int(bins["count"][index])
        )

    def _narrow(
        self, names: Iterable[Name], select_bins: Callable[[Name], Iterable[int]]
    ) -> None:
        """Subdivide the bins returned by ``select_bins`` until each has one distinct value."""
        while unresolved_bins := [
            (name, index)
            for name in names
            for index in sorted(set(select_bins(name)), reverse=True)
            if self._cells[name]["low"][index] < self._cells[name]["high"][index]
        ]:
            # Replace bins from last to first so that the remaining indexes stay valid.
            for (name, index), sub_bins in zip(
                unresolved_bins, self._subdivide(unresolved_bins)
            ):
                bins = self._cells[name]
                self._cells[name] = np.concatenate(
                    [bins[:index], sub_bins, bins[index + 1 :]]
                )

    def _subdivide(
        self, unresolved_bins: Sequence[tuple[Name, int]]
    ) -> list[np.ndarray]:
        """Split high-count bins into equal-width sub-bins, and the rest by distinct value."""
        value_exprs, when_clauses = [], []
        for position, (name, index) in enumerate(unresolved_bins):
            low, high, count = self._cells[name][index].item()
            column = self._slots[name]
            value_exprs.append(
                f"if({column} BETWEEN {low!r}D AND {high!r}D, {column}, NULL)"
            )
            sub_bin_sql = (
                f"floor((value - {low!r}D) / {high - low!r}D * {PARTS_PER_CELL})"
            )
            when_clauses.append(
                f"WHEN {position} THEN {sub_bin_sql if count > LISTED_CELL_ROWS else 'value'}"
            )
        return self._count_cells(
            value_exprs, f"CASE position {' '.join(when_clauses)} END"
        )

    def _count_cells(self, values: Sequence[str], bin_sql: str) -> list[np.ndarray]:
        """Compute a sorted histogram for each value expression in a single pass."""
        bin_table = (
            melt(self._rows, F.expr(f"array({', '.join(values)})"), keep=["weight"])
            .filter("abs(value) < double('inf') AND weight > 0")
            .groupBy("position", F.expr(bin_sql))
            .agg(
                *map(
                    F.expr,
                    ["min(value) AS low", "max(value) AS high", "sum(weight) AS count"],
                )
            )
            .toArrow()
        )
        bins = np.empty(bin_table.num_rows, BIN_DTYPE)
        for field in BIN_DTYPE.names:
            bins[field] = bin_table[field].to_numpy()
        positions = bin_table["position"].to_numpy()
        return [
            np.sort(bins[positions == index], order="low")
            for index in range(len(values))
        ]
