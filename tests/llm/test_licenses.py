"""Tests for license detection, using an exhaustive span search and realistic license notices and texts."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import word_ngrams
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import row_multiset
from wattloom.llm import license_templates as texts
from wattloom.llm.license_templates import LicenseTemplate, default_templates
from wattloom.llm.licenses import MIN_DICE, TemplateIndex, scan_licenses

WORDS = st.sampled_from("abcd")
INDEX = TemplateIndex(default_templates(), MIN_DICE)


@settings(deadline=None, max_examples=300)
@example(list("aacacb"), [list("aacacb")], 1)
@example(list("abbbbbbbbbbbbc"), [list("abc")], 0.8)
@given(
    st.lists(WORDS, max_size=20),
    st.lists(st.lists(WORDS, max_size=8), max_size=3),
    st.sampled_from([0.5, 0.8, 1]),
)
def test_size_bound_pruning_has_no_false_negatives(words, templates, threshold):
    def dice_score(start: int, end: int, template: list[str]) -> float:
        span_bigrams = set(word_ngrams(words[start:end], 2))
        template_bigrams = set(word_ngrams(template, 2))
        return (
            2
            * len(span_bigrams & template_bigrams)
            / (len(span_bigrams) + len(template_bigrams))
        )

    index = TemplateIndex(
        [
            LicenseTemplate(i, "permissive", " ".join(template))
            for i, template in enumerate(templates)
        ],
        threshold,
    )
    (matches,) = index.scan(pa.array([" ".join(words)]))["license_matches"]
    spans = [
        (start, end)
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
    ]
    assert bool(matches) == any(
        dice_score(*span, template) >= threshold
        for span in spans
        for template in templates
    )
    assert all(
        score == dice_score(start, end, templates[i]) >= threshold
        for i, _, score, start, end in matches
    )


@pytest.mark.parametrize(
    ("wording", "expected"),
    [
        ("Released under the MIT Licence.", ["MIT"]),
        ("licensed under GPLv2", ["GPL-2.0"]),
        (
            "It is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        ("It is licensed under the GNU General Public License.", ["GPL"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        ("// SPDX-License-Identifier: MPL-2.0", ["MPL-2.0"]),
        (
            texts.MIT_TEXT.replace("\n", "\r\n * ").replace(
                "AUTHORS", "MAKERS OF THIS TOOL"
            ),
            ["MIT"],
        ),
        (texts.BSD_TEXT.format(third_clause=""), ["BSD-2-Clause"]),
        (texts.BSD_TEXT.format(third_clause=texts.BSD_THIRD_CLAUSE), ["BSD-3-Clause"]),
        (texts.APACHE_HEADER, ["Apache-2.0"]),
        (texts.MIT_TEXT[:500], []),
        (
            "She got her driving license at MIT, with all the rights that are reserved for it.",
            [],
        ),
    ],
    ids=lambda value: str(value)[:30],
)
def test_detects_license_embedded_in_other_text(wording, expected):
    (matches,) = INDEX.scan(pa.array([f"{prose(1, 30)} {wording} {prose(2, 30)}"]))[
        "license_matches"
    ]
    assert [match[0] for match in matches] == expected


def test_long_license_with_repeated_phrases_matches_in_full():
    # Synthetic license whose clauses all share the same prefix.
    clauses = " ".join(f"{prose(1, 30)} {prose(seed, 20)}" for seed in range(2, 40))
    index = TemplateIndex([LicenseTemplate("long", "copyleft", clauses)], MIN_DICE)
    (matches,) = index.scan(pa.array([f"{prose(50, 24)} {clauses} {prose(51, 24)}"]))[
        "license_matches"
    ]
    assert matches == [("long", "copyleft", 1, 24, 24 + 38 * 50)]


def test_assigns_best_matching_license_and_most_restrictive_category(corpus):
    rows = [
        (1, f"All rights reserved. {prose(1, 30_000)} {texts.ISC_TEXT}"),
        (2, "all rights"),
        (3, "reserved"),
    ]
    result_df = scan_licenses(corpus(rows + EDGE_CASE_TEXTS)).select(
        "doc_id", "license", "license_dice", "license_category"
    )
    unlicensed = [
        (doc_id, None, None, None) for doc_id, _ in rows[1:] + EDGE_CASE_TEXTS
    ]
    assert row_multiset(result_df) == row_multiset(
        [(1, "ISC", 1, "proprietary"), *unlicensed]
    )
    assert scan_licenses(corpus([])).isEmpty()
