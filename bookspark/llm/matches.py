"""Compute regex match offsets using only built-in Spark functions.

Spark can extract all matches and the gaps between them, but not their offsets. The scan records
their lengths, and a cumulative sum converts those to spans in time linear in the number of matches.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LengthFunction = Callable[[Column], Column]


def match_steps(
    text: Column,
    pattern: Column,
    rule_index: Column,
    length_fn: LengthFunction = F.length,
    accept: LengthFunction = F.isnotnull,
) -> Column:
    """Return an array with one ``(rule, gap, size, accepted)`` struct per match.

    Matches are leftmost and non-overlapping. ``length_fn`` computes the length of each match and of
    the gap before it. A match rejected by ``accept`` still consumes its text. The pattern must not
    match the empty string.
    """

    def build_step(match: Column, gap: Column) -> Column:
        return F.struct(
            rule_index.alias("rule"),
            length_fn(gap).alias("gap"),
            length_fn(match).alias("size"),
            accept(match).alias("accepted"),
        )

    steps = F.zip_with(
        F.regexp_extract_all(text, pattern, 0), F.split(text, pattern), build_step
    )
    without_trailing_gap = F.filter(steps, lambda step: step.size.isNotNull())
    return F.when(F.regexp_like(text, pattern), without_trailing_gap).otherwise(
        F.array()
    )


def match_spans(scanned_df: DataFrame) -> DataFrame:
    """Convert accepted ``steps`` to spans: ``row``, ``rule``, ``start`` and exclusive ``end``."""
    cumulative_window = Window.partitionBy("row", "rule").orderBy("turn")
    return (
        scanned_df.select("row", F.posexplode("steps").alias("turn", "step"))
        .select("row", "turn", "step.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(cumulative_window))
        .filter("accepted")
        .select("row", "rule", (F.col("end") - F.col("size")).alias("start"), "end")
    )
