"""Test license rule invariants, phrase matching against brute force, and overlap resolution."""

import random
import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from bookspark.llm.license_rules import MAX_RULE_WORDS, PHRASE_RULES, RULES
from bookspark.llm.license_scan import find_licenses
from tests.llm.samples import (
    assert_same_multiset,
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
)


def test_keyword_prefilter_has_no_false_negatives():
    def check_rule(rule):
        @settings(max_examples=6, deadline=None, database=None, phases=[Phase.generate])
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_match_invariants(match):
            words = match.split(" ")
            assert rule.keyword in words and all(words) and len(words) <= MAX_RULE_WORDS

        assert_match_invariants()

    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200
    for rule in RULES:
        check_rule(rule)


def test_mentions_match_brute_force(spark):
    rng = random.Random(4)
    fragments = "GNU General Public License;cc;by;CC-BY;apache;mit;license;émit;nc;liCENSE".split(
        ";"
    )
    separators = [" ", "\n * ", "_", "", " "]
    rows = make_edge_case_rows() + [(300, "cc by " * 20_000)]
    rows += [
        (n, "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(30)))
        for n in range(200)
    ]

    def brute_force_mentions(doc_id, text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        phrases = [(rule.pattern.split(), rule.label) for rule in PHRASE_RULES]
        mentions = [
            (start, label)
            for start in range(len(words))
            for phrase, label in phrases
            if words[start : start + len(phrase)] == phrase
        ]
        return doc_id, len(words), mentions

    result_df = find_licenses(make_documents_df(spark, rows))
    result_df = result_df.selectExpr(
        "doc_id", "n_words", "transform(mentions, m -> (m.start, m.label))"
    )
    assert_same_multiset(result_df, [brute_force_mentions(*row) for row in rows])


def test_overlaps_are_resolved_by_containment_then_priority(spark):
    cases = {
        "Er kam mit dem Gnu und einem Apache.": [],
        "Licensed under CC BY.": ["cc-by"],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
        "Apache License,\n * v2.0. All rights reserved": [
            "apache-2.0",
            "all-rights-reserved",
        ],
        "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
        "the GNU General Public License, version 3": ["gpl-3.0"],
        "MIT License or the Apache License": ["mit", "apache"],
        "SPDX-License-Identifier: MIT-0": ["mit-0"],
        "SPDX-License-Identifier: zlib licence": ["zlib"],
        "dedicated to the public domain dedication and license": ["pddl"],
        "Tous droits réservés.": ["all-rights-reserved"],
    }
    texts = list(cases)
    result_df = find_licenses(make_documents_df(spark, list(enumerate(texts))))
    label_rows = result_df.select("doc_id", "detections.label").collect()
    assert {texts[doc_id]: labels for doc_id, labels in label_rows} == cases
