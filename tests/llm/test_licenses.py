"""Tests for license detection. All documents, copyright holders and modified notices are synthetic."""

import textwrap
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from fraudsieve.llm.license_templates import TEMPLATES
from fraudsieve.llm.licenses import scan_licenses
from fraudsieve.llm.patience import align_words, longest_increasing_subsequence
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

DETERMINISTIC_SETTINGS = settings(deadline=None, database=None, derandomize=True)
WORDS = st.lists(st.sampled_from("abcdefgh"), max_size=14)


@DETERMINISTIC_SETTINGS
@given(st.permutations(range(8)))
def test_finds_longest_increasing_subsequence(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert all(a < b and c < d for (a, c), (b, d) in pairwise(subsequence))
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@DETERMINISTIC_SETTINGS
@given(WORDS, WORDS)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align_words(text, template)
    assert all(text[a] == template[b] for a, b in pairs) and all(
        a < b and c < d for (a, c), (b, d) in pairwise(pairs)
    )
    assert len(align_words(template, template)) == len(template)


def test_aligns_words_unique_only_between_anchors():
    text = "p x q A r x s B t x u".split()
    template = "1 x 2 A 3 x 4 B 5 x 6".split()
    assert align_words(text, template) == [(i, i) for i in (1, 3, 5, 7, 9)]


def test_detects_and_distinguishes_every_template_after_reformatting(spark):
    notices = [
        textwrap.indent(textwrap.fill(" ".join(t.text.upper().split()), 30), " * ")
        for t in TEMPLATES
    ]
    texts = [
        f"É {generate_text(n)} of the\n{notice}\nthe {generate_text(n, lang='fr')}"
        for n, notice in enumerate(notices)
    ]
    for doc_id, row in collect_by_id(scan_licenses(documents(spark, texts))).items():
        (match,) = row.matches
        assert (row.license, row.category, row.coverage) == (*TEMPLATES[doc_id][:2], 1)
        assert texts[doc_id][match.start : match.end] == notices[doc_id].strip(" *.:")


def test_detects_edited_repeated_and_adjacent_notices_without_false_positives(spark):
    mit_grant = next(
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission is")
    )
    mit = "Released under the MIT License."
    apache = "Licensed under the Apache License, Version 2.0."
    cases = {
        mit_grant.replace("any person", "every customer of Example Ltd").replace(
            "sublicense, ", ""
        ): ["MIT"],
        f"{mit} {mit} {mit}": ["MIT"] * 3,
        f"{apache}\n{mit}\nAll rights reserved.": [
            "Apache-2.0",
            "MIT",
            "All-Rights-Reserved",
        ],
        f"{generate_text(0, 50_000)} Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Released under the Example License.": [],
        " ".join(sorted(mit_grant.split())): [],
        f"All {generate_text(0, 9)} rights {generate_text(1, 9)} reserved": [],
    }
    results = collect_by_id(scan_licenses(documents(spark, list(cases))))
    assert [
        [match.license for match in results[n].matches] for n in range(len(cases))
    ] == list(cases.values())
    assert 0.9 < results[0].coverage < 1
    assert (results[2].license, results[2].category) == (
        "All-Rights-Reserved",
        "proprietary",
    )


def test_edge_case_rows_have_no_license(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, (None, "x"), (None, "x")])
    assert [tuple(row[1:]) for row in scan_licenses(docs_df).collect()] == [
        (None, None, 0, [])
    ] * docs_df.count()
    assert scan_licenses(docs_df.limit(0)).collect() == []
