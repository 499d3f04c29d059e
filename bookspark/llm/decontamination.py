"""Detect benchmark passages in training text using spaced seeds, tolerating word substitutions.

A window of words overlaps the benchmark if some benchmark window has the same first and last word
and differs in at most a few others. Each fixed mask ignores some inner positions, and for any
allowed set of substitutions at least one mask ignores all of them. Joining on the masked hashes
therefore has no false negatives, and every candidate match is then verified word by word.
"""

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookspark.llm.corpus import drop_rows_by_key, select_typed_columns, select_texts
from bookspark.operators.lookup import get_broadcast_threshold, salted_join
from bookspark.sources.scratch import checkpoint_table

WINDOW = 13
SUBSTITUTIONS = 2
MIN_ITEM_WORDS = 8

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_INDEX_ROW_OVERHEAD = 64


def spaced_masks(window: int, substitutions: int) -> list[list[int]]:
    """Return the positions in each mask: both ends plus two interleaved groups of inner positions.

    There are two more groups than substitutions, so some pair of groups is always unchanged.
    """
    num_groups = substitutions + 2
    return [
        [
            0,
            *(pos for pos in range(1, window - 1) if pos % num_groups in pair),
            window - 1,
        ]
        for pair in combinations(range(num_groups), 2)
    ]


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    substitutions: int = SUBSTITUTIONS,
) -> DataFrame:
    """Find the passages of each document that overlap the benchmark.

    Returns ``doc_id``, ``contaminated``, ``n_words_covered``, ``item_ids`` and ``spans`` per row.

    ``benchmark`` has ``item_id`` and ``text``. Words are lowercased runs of letters and digits;
    ``spans`` are the maximal ``(start, end)`` ranges of overlapping words, zero-based and
    end-exclusive. An item shorter than the window must match exactly and in full, and items with
    fewer than eight words are ignored. A window shared by several items is attributed to the
    smallest id.

    Null and empty texts on either side match nothing, and long texts are not truncated. Duplicate
    rows and rows with null ids each produce an output row; an item with a null id still counts as
    contamination. Other columns are ignored. Empty ``docs`` gives an empty result, and an empty
    benchmark leaves every document uncontaminated.
    """
    overlaps_by_row = (
        _find_verified_hits(docs, benchmark, window, substitutions)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.collect_set(F.sequence("start", F.col("end") - 1)).alias("windows"),
        )
        .withColumn("covered", F.sort_array(F.array_distinct(F.flatten("windows"))))
        .select(
            "row_key",
            "item_ids",
            F.size("covered").alias("n"),
            _positions_to_runs(F.col("covered")),
        )
    )
    return (
        select_texts(docs)
        .join(overlaps_by_row, "row_key", "left")
        .select(
            "doc_id",
            F.isnotnull("n").alias("contaminated"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n_words_covered"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("spans", F.array()).alias("spans"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    substitutions: int = SUBSTITUTIONS,
) -> DataFrame:
    """Drop the rows that :func:`find_benchmark_overlaps` flags, preserving all columns."""
    hits = _find_verified_hits(docs, benchmark, window, substitutions)
    return drop_rows_by_key(docs, hits.select("row_key").distinct())


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, substitutions: int
) -> DataFrame:
    """Return ``row_key``, ``start``, ``end`` and ``item_id`` per overlap and matching mask."""
    if window < max(MIN_ITEM_WORDS, substitutions + 4) or substitutions < 0:
        raise ValueError(
            f"A window of {window} words cannot allow {substitutions} substitutions"
        )
    masks = spaced_masks(window, substitutions)
    prefix_mask = list(range(MIN_ITEM_WORDS))
    index = checkpoint_table(_build_seed_index(benchmark, window, masks, prefix_mask))
    probes = _sliding_windows(
        select_texts(docs), "row_key", window, F.lit(MIN_ITEM_WORDS)
    ).withColumn("seed", F.explode(_compute_seeds("words", [*masks, prefix_mask])))
    if index.count() * (8 * window + _INDEX_ROW_OVERHEAD) <= get_broadcast_threshold(
        docs.sparkSession
    ):
        candidates = probes.join(F.broadcast(index), "seed")
    else:
        candidates = salted_join(probes, index, ["seed"], "row_key")

    word_matches = [
        F.get("words", pos) == F.get("item_words", pos) for pos in range(window)
    ]
    match_count = reduce(add, (is_match.cast("int") for is_match in word_matches))
    is_fuzzy_match = (
        word_matches[0] & word_matches[-1] & (match_count >= window - substitutions)
    )
    item_size = F.array_size("item_words")
    is_exact_match = F.slice("words", 1, item_size) == F.col("item_words")
    return candidates.filter(is_fuzzy_match | is_exact_match).select(
        "row_key", "start", (F.col("start") + item_size).alias("end"), "item_id"
    )


def _build_seed_index(
    benchmark: DataFrame, window: int, masks: list[list[int]], prefix_mask: list[int]
) -> DataFrame:
    """Index each distinct benchmark window by its seeds; short items get only a prefix seed."""
    items = select_typed_columns(benchmark, item_id="long", text="string")
    min_words = F.greatest(
        F.least(F.size("all_words"), F.lit(window)), F.lit(MIN_ITEM_WORDS)
    )
    seeds = F.when(
        F.size("item_words") == window, _compute_seeds("item_words", masks)
    ).otherwise(_compute_seeds("item_words", [prefix_mask]))
    return (
        _sliding_windows(items, "item_id", window, min_words)
        .groupBy(F.col("words").alias("item_words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("seed", F.explode(seeds))
    )


def _sliding_windows(
    df: DataFrame, key_col: str, window: int, min_words: Column
) -> DataFrame:
    """Return a window of hashed ``words`` for each ``start`` with at least ``min_words`` left."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    last_start = F.size("all_words") - min_words
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    return (
        df.select(
            key_col,
            F.transform(words, lambda word: F.xxhash64(word)).alias("all_words"),
        )
        .withColumn("start", F.explode(starts))
        .select(
            key_col,
            "start",
            F.slice("all_words", F.col("start") + 1, window).alias("words"),
        )
    )


def _compute_seeds(words_col: str, masks: list[list[int]]) -> Column:
    def compute_seed(mask: list[int]) -> Column:
        mask_hash = F.xxhash64(F.lit(str(mask)))
        return F.xxhash64(mask_hash, *(F.get(words_col, pos) for pos in mask))

    return F.array(*map(compute_seed, masks))


def _positions_to_runs(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal ``(start, end)`` runs."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    ).alias("spans")
