"""Test BPE encoding and decoding against the ``tokenizers`` library run on whole texts."""

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from bookspark.errors import ConfigurationError
from bookspark.llm import bpe
from tests.comparing import get_physical_plan
from tests.llm.samples import (
    assert_same_multiset,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


@pytest.mark.parametrize("max_common_words", [0, 30, 10**6])
def test_encode_matches_reference_and_round_trips(
    spark, vocabulary, library, monkeypatch, max_common_words
):
    monkeypatch.setattr(bpe, "_BLOCK_WORDS", 2000)
    monkeypatch.setattr(bpe, "_DECODED_AT_ONCE", 2000)
    rng = random.Random(7)
    fragments = [*" \n\t\r\x0b\x1c\x85\xa0 ᠎​　", "  ", "'s", "'LL", "'", "the"]
    fragments += [
        "Été",
        "é",
        "岚",
        "🙂",
        "42",
        "²Ⅷ",
        "?!",
        "\0",
        "<|endoftext|>",
        "<|",
        "x" * 300,
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(300)
    ]
    rows += [*make_edge_case_rows(), (400, "ab" * 50_000), (401, " " * 50_000 + "x")]

    encoded_df = bpe.encode(
        make_documents_df(spark, rows), vocabulary, max_common_words
    )
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, struct.pack(f"<{len(ids)}I", *ids), text or ""))
    assert_same_multiset(
        bpe.decode(encoded_df, vocabulary, keep=encoded_df.columns), expected
    )


def test_encode_matches_reference_for_unicode_newer_than_jvm(
    spark, vocabulary, library
):
    # Blocks extended in Unicode 14 to 16, including unassigned code points, plus emoji from those versions.
    blocks = [(0x870, 0x8A0), (0x9FF8, 0xA000), (0x10570, 0x105C0), (0x11F00, 0x11F60)]
    blocks += [(0x16A70, 0x16AD0), (0x1FAE0, 0x1FB00), (0x31340, 0x31360)]
    new_chars = [
        chr(code_point) for start, end in blocks for code_point in range(start, end)
    ]
    rows = [
        (ord(char), f"{char}'s a{char}'ll 1{char}2 ({char}) <|endoftext|>{char}")
        for char in new_chars
    ]

    encoded_df = bpe.encode(make_documents_df(spark, rows), vocabulary).select(
        "doc_id", "token_ids"
    )
    expected = [
        (doc_id, library.encode(text, add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert_same_multiset(encoded_df, expected)


def test_encode_does_not_shuffle_text_blocks(spark, vocabulary):
    plan = get_physical_plan(
        bpe.encode(make_documents_df(spark, [(1, "some words")]), vocabulary)
    )
    plan_above_scan = plan.partition("FileScan")[0]
    assert "Bucketed: true" in plan and "Exchange" not in plan_above_scan


def test_decode_matches_reference_for_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(8)
    id_sequences = [rng.choices([*range(256), 50256, 60_000], k=12) for _ in range(200)]
    expected = [
        (1, ids, library.decode(ids, skip_special_tokens=False)) for ids in id_sequences
    ]
    expected += [(None, None, ""), (2, [], ""), (3, [None, 64], "a")]
    schema = "doc_id long, token_ids array<int>, head string"
    encoded_df = with_conflicting_columns(
        spark.createDataFrame(expected, schema).coalesce(2)
    )
    decoded_df = bpe.decode(encoded_df, vocabulary, keep=["doc_id", "token_ids"])
    assert_same_multiset(decoded_df, expected)
    assert "BroadcastHashJoin" in get_physical_plan(decoded_df)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ConfigurationError, match="byte-level"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
