"""Test SimHash fingerprints, pivot cells and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from bookspark.llm.components import EDGE_SCHEMA, connected_components
from bookspark.llm.pivots import Pivots
from bookspark.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from tests.llm.samples import (
    assert_same_multiset,
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42)
        for n in shingle_starts
    ]
    bit_counts = [
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    ]
    unsigned = sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    return unsigned - 2**64 * (unsigned >= 2**63)


def group_fingerprints(fingerprints):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if ((left ^ right) % 2**64).bit_count() <= 3 and left not in groups[right]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return groups


def make_fingerprint_cluster(seed, count, max_distance):
    """Return distinct fingerprints within Hamming distance `max_distance` of a random centre."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    flipped_bits = (
        rng.sample(range(64), rng.randint(0, max_distance)) for _ in range(count)
    )
    masks = {sum(1 << bit for bit in bits) for bits in flipped_bits}
    return np.array([centre ^ mask for mask in masks], np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_pivot_cells_and_pruning_find_all_pairs_within_radius(radius):
    fingerprints = make_fingerprint_cluster(1, 150, 6)
    pivots = Pivots(radius, seed=radius)
    cells = pivots.cells(fingerprints)
    pairs = (
        pivots.close_pairs(cells.ravel(), np.repeat(fingerprints, cells.shape[1]))
        // cells.shape[1]
    )
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    expected = set(zip(*np.nonzero(np.triu(distances <= radius, 1))))
    assert set(zip(*np.sort(pairs, axis=0))) == expected


def test_connected_components_on_chain_and_star_graphs(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "4")
    chain = random.Random(2).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 700))]
    edges_df = spark.createDataFrame(
        [((max(edge), 0), (min(edge), 0)) for edge in edges], EDGE_SCHEMA
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in [*range(501, 700), 999]
    ]
    assert_same_multiset(
        connected_components(edges_df).select("node.rank", "root.rank"), expected
    )


def test_splitting_oversized_cells_preserves_components(spark):
    fingerprints = [
        *make_fingerprint_cluster(3, 300, 6).tolist(),
        *make_fingerprint_cluster(4, 30, 4).tolist(),
    ]
    fingerprints_df = spark.createDataFrame(
        [(0, v) for v in fingerprints], "rank long, fingerprint long"
    )
    components_df = connected_components(
        build_fingerprint_edges(fingerprints_df, max_distance=3, cell_rows=30)
    )
    expected = [
        (v, min(group))
        for v, group in group_fingerprints(fingerprints).items()
        if v != min(group)
    ]
    assert_same_multiset(components_df.select("node.name", "root.name"), expected)


@pytest.fixture(scope="module")
def corpus():
    """Return edge-case, near-duplicate and duplicate rows with their fingerprints and groups."""
    rng = random.Random(9)
    words, rows = generate_text(rng, 300).split(), make_edge_case_rows()
    for doc_id in rng.sample(range(60), 60):
        words[rng.randrange(300)] = "CHANGED"
        rows.append((doc_id, " ".join(words)))
    rows += [(100 + n, "Two\twords") for n in range(40)]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = group_fingerprints(fingerprints)
    member_ids = [
        [row[0] for row, v in zip(rows, fingerprints) if v in groups[value]]
        for value in fingerprints
    ]
    min_doc_ids = [
        min((n for n in ids if n is not None), default=None) for ids in member_ids
    ]
    return (
        rows,
        fingerprints,
        min_doc_ids,
        [min(groups[value]) for value in fingerprints],
    )


def test_find_near_duplicates_matches_brute_force(spark, corpus):
    rows, fingerprints, min_doc_ids, group_ids = corpus
    assert len(set(group_ids)) < len(set(fingerprints)) - 10
    expected = zip((doc_id for doc_id, _ in rows), fingerprints, min_doc_ids)
    assert_same_multiset(find_near_duplicates(make_documents_df(spark, rows)), expected)


def test_drop_near_duplicates_keeps_min_id_per_group(spark, corpus):
    rows, _, min_doc_ids, group_ids = corpus
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = dict(zip(group_ids, min_doc_ids)).values()
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(str(row[-3]) for row in deduplicated_df.collect()) == sorted(
        map(str, expected)
    )
