"""Test the masks against all substitution sets, and the operator against a brute-force search."""

import random
from itertools import combinations

import pytest

from bookspark.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    spaced_masks,
)
from tests.comparing import get_physical_plan
from tests.llm.samples import (
    assert_same_multiset,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.mark.parametrize(("window", "substitutions"), [(13, 2), (13, 0), (20, 3)])
def test_every_allowed_substitution_set_has_a_disjoint_mask(window, substitutions):
    masks = spaced_masks(window, substitutions)
    for substituted_positions in combinations(range(1, window - 1), substitutions):
        assert any(set(mask).isdisjoint(substituted_positions) for mask in masks)


@pytest.mark.parametrize("threshold", ["32m", "-1"])
def test_overlaps_match_brute_force(spark, setting, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(8)

    def generate_words(count):
        return [f"wört{rng.randrange(50)}" for _ in range(count)]

    def get_overlap_length(words, item):
        if len(item) < 13:
            return len(item) * (len(item) >= 8 and words[: len(item)] == item)
        windows = (
            list(zip(words, item[offset : offset + 13]))
            for offset in range(len(item) - 12)
        )
        match_flags = (
            [a == b for a, b in window] for window in windows if len(window) == 13
        )
        return 13 * any(
            flags[0] and flags[-1] and sum(flags) >= 11 for flags in match_flags
        )

    items = [generate_words(count) for count in (7, 8, 12, 13, 14, 30, 45)]
    rows = make_edge_case_rows()
    expected = [(doc_id, False, 0, []) for doc_id, _ in make_edge_case_rows()]
    for doc_id in range(120):
        substitution_rate = rng.choice([0, 0.1, 0.25])
        passage = [
            word if rng.random() > substitution_rate else "other"
            for word in rng.choice(items)
        ]
        words = (
            generate_words(rng.randrange(3))
            + passage
            + generate_words(rng.randrange(3))
        )
        rows.append((doc_id, rng.choice([" ", ",\n"]).join(words).upper()))
        matches = [
            (item_id, range(start, start + length))
            for item_id, item in enumerate(items)
            for start in range(len(words))
            if (length := get_overlap_length(words[start:], item))
        ]
        covered_positions = {position for _, span in matches for position in span}
        expected.append(
            (
                doc_id,
                bool(matches),
                len(covered_positions),
                sorted({n for n, _ in matches}),
            )
        )

    benchmark_rows = [
        *enumerate(map(" ".join, items)),
        (50, " ".join(items[5])),
        (51, None),
        (52, ""),
    ]
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, benchmark_rows)
    )
    assert 30 < sum(row[1] for row in expected) < 110
    assert_same_multiset(overlaps_df.drop("spans"), expected)
    assert "Python" not in get_physical_plan(
        overlaps_df
    ) and "Arrow" not in get_physical_plan(overlaps_df)


def test_spans_are_maximal_and_only_contaminated_rows_are_dropped(spark):
    item = " ".join(f"w{n}" for n in range(15))
    contaminated_text = f"a b {item} c {item}"
    docs_df = make_documents_df(
        spark,
        [
            (1, contaminated_text),
            (1, "clean"),
            (1, "clean"),
            (None, item),
            (None, None),
        ],
    )
    benchmark_df = make_benchmark_df(spark, [(None, item)])

    spans_df = (
        find_benchmark_overlaps(docs_df, benchmark_df)
        .filter("contaminated")
        .select("doc_id", "spans")
    )
    assert_same_multiset(spans_df, [(1, [(2, 17), (18, 33)]), (None, [(0, 15)])])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(str(row[-2]) for row in clean_df.collect()) == [
        "None",
        "clean",
        "clean",
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 5
