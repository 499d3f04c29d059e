"""Test the trie against a dictionary, and exact deduplication against grouping in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bookspark.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from bookspark.llm.patricia import PatriciaTrie
from bookspark.sources.tables import read_table
from tests.comparing import get_physical_plan
from tests.llm.samples import (
    assert_same_multiset,
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
)


@settings(deadline=None)
@given(st.lists(st.text("ab\0", max_size=6).map(str.encode)))
def test_trie_grouping_matches_dictionary(keys):
    trie, expected = PatriciaTrie(), defaultdict(list)
    for i, key in enumerate(keys):
        trie.insert(key, -i, i)
        expected[key].append(i)
    terminals = [terminal for subtree in trie.spill() for terminal in subtree]

    assert sorted((t.key, t.members) for t in terminals) == sorted(expected.items())
    assert all(
        -t.owner == max(t.members) == t.members[t.owning_member] for t in terminals
    )
    assert trie.held_bytes == 0


def test_trie_spills_largest_subtree_first():
    trie = PatriciaTrie()
    for key in (b"ant", b"bee", b"beetle", b"b" * 5000):
        trie.insert(key, 0, 0)
    (spilled,) = trie.spill(keep_bytes=2000)
    assert {terminal.key[:1] for terminal in spilled} == {b"b"} and len(spilled) == 3


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [generate_text(rng, 5) for _ in range(40)] + [
        "Été",
        "été",
        "ÉTÉ",
        "ÉtÉ",
        "ab",
        "ab ",
        "a",
    ]
    hot_key_rows = [
        (doc_id, rng.choice(["The Hot one", "the hot ONE"])) for doc_id in range(150)
    ]
    return [
        *make_edge_case_rows(),
        *hot_key_rows,
        *((doc_id, rng.choice(texts)) for doc_id in range(200, 450)),
    ]


@pytest.mark.parametrize(
    ("fold_case", "keep_largest", "trie_bytes"),
    [(True, True, 2**26), (False, False, 3000)],
)
def test_duplicate_groups_match_brute_force(
    spark, rows, fold_case, keep_largest, trie_bytes
):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text) if fold_case else text or ""].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep_id = (max if keep_largest else min)(
            (n for n in ids if n is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i, doc_id in enumerate(ids):
            expected.append(
                (doc_id, keep_id, len(ids), i == ids.index(keep_id), digest)
            )

    actual_df = find_exact_duplicates(
        make_documents_df(spark, rows), fold_case, keep_largest, trie_bytes
    )
    assert_same_multiset(actual_df.drop("row_key"), expected)


def test_dedup_keeps_one_complete_row_when_ids_tie(spark):
    rows = [
        (1, "Same", "b"),
        (1, "same", "b"),
        (2, "x", "b"),
        (2, "x", "a"),
        (None, "y", None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df, fold_case=True)
    actual = {(row[-3], row[-2].lower(), row[-1]) for row in deduped_df.collect()}
    assert (deduped_df.columns, deduped_df.count()) == (docs_df.columns, 3)
    assert actual == {(1, "same", "b"), (2, "x", "a"), (None, "y", None)}


def test_dedup_shuffles_documents_once(spark, small_folder, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduped_df = drop_exact_duplicates(read_table(spark, small_folder, "documents"))
    plan_above_scan = get_physical_plan(deduped_df).partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1
