"""Test suffix array construction and substring deduplication against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bookspark.llm.difference_cover import find_repeat_starts, build_suffix_array
from bookspark.llm.suffix_dedup import remove_repeated_passages
from bookspark.sources.tables import read_table
from tests.comparing import get_physical_plan
from tests.llm.samples import (
    assert_same_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=12), st.integers(1, 12))
def test_suffix_array_sorts_every_suffix(pattern, repetitions):
    symbols = pattern * repetitions
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_repeats_do_not_cross_segment_boundaries():
    data = np.frombuffer(b"abcab" + b"cxabc", np.uint8)
    assert find_repeat_starts(data, np.array([0, 5, 10]), 3).tolist() == [0, 7]


def brute_force_dedup(rows, min_length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def get_windows(data):
        return [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]

    window_counts = Counter(
        window for _, data in encoded_docs for window in get_windows(data)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(get_windows(data)):
            if window_counts[window] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def test_dedup_matches_brute_force_at_default_min_length(spark):
    rng = random.Random(5)
    passage = generate_text(rng, 200)
    repeated = generate_text(rng, 80)
    accented = generate_text(rng, 60, "east")
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{passage[500:899]}>",
        f"[{passage[500:899]}]",
        passage[500:700],
        passage[700:900],
        f"{repeated} | {generate_text(rng, 40)} | {repeated}",
        "a" * 400,
        "b" * 401,
        "xyz" * 7000,
        f"é{accented}é",
        f"©{accented}è",
        make_edge_case_rows()[5][1][16_000:17_000],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_same_multiset(
        remove_repeated_passages(make_documents_df(spark, rows)),
        brute_force_dedup(rows, 400),
    )


@pytest.mark.parametrize("anchor_bytes", [2**20, 600])
def test_splitting_skewed_anchor_preserves_results(spark, anchor_bytes):
    rng = random.Random(6)
    shared_text = generate_text(rng, 12)

    def generate_noise() -> str:
        return "".join(rng.choices("01", k=rng.randrange(60)))

    rows = [
        (
            n,
            generate_noise()
            + shared_text[: rng.choice([0, 30, 45, 90])]
            + generate_noise(),
        )
        for n in range(150)
    ]
    rows += [(200 + n, "c" * (40 + n)) for n in range(30)]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), 48, anchor_bytes
    )
    assert_same_multiset(result_df, brute_force_dedup(rows, 48))


def test_passage_extraction_and_removal_share_one_text_shuffle(
    spark, small_folder, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    plan = get_physical_plan(
        remove_repeated_passages(read_table(spark, small_folder, "documents"))
    )
    assert len(re.findall(r"FileScan parquet \[doc_id", plan)) == 1
