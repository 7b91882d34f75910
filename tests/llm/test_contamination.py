"""Tests for winnowing-based contamination detection, checked against an exhaustive n-gram search."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import row_multiset, get_physical_plan
from wattloom.llm.contamination import (
    SEGMENT_WORDS,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"
PASSAGE = prose(1, 13)


def collect_results(df) -> list[tuple]:
    return sorted(map(tuple, df.drop("spans").collect()), key=repr)


@pytest.mark.parametrize("window", [13, 6])
def test_matches_brute_force_on_repetitive_texts_and_varied_item_lengths(
    corpus, window
):
    rng = random.Random(window)

    def random_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "é"], [10, 3, 1], k=n_words))

    items = [(i, random_text(i)) for i in range(30)] + [
        (None, "ONE"),
        (5, random_text(9)),
        (40, None),
        (41, EDGE_CASE_TEXTS[10][1]),
    ]
    rows = [(i, random_text(rng.randrange(80))) for i in range(60)] + EDGE_CASE_TEXTS
    result_df = find_contamination(
        corpus(rows), corpus(items, BENCHMARK_SCHEMA), window
    )
    assert collect_results(result_df) == sorted(
        brute_force.contamination(rows, items, window), key=repr
    )
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Pandas", "InArrow")
    )


def test_finds_matches_across_segment_boundaries(corpus):
    item_words = prose(2, 2 * SEGMENT_WORDS).split()
    starts = range(SEGMENT_WORDS - 15, SEGMENT_WORDS + 3)
    rows = [
        (start, " ".join(["pad"] * start + item_words[start : start + 13]))
        for start in starts
    ]
    result_df = find_contamination(
        corpus(rows), corpus([(1, " ".join(item_words))], BENCHMARK_SCHEMA)
    )
    assert {row.doc_id: row.spans for row in result_df.collect()} == {
        start: [(start, start + 13)] for start in starts
    }


def test_drops_at_five_percent_overlap_and_ignores_twelve_word_matches(corpus):
    rows = [
        (1, PASSAGE + " pad" * 247),
        (2, PASSAGE + " pad" * 248),
        (3, prose(1, 12)),
        (None, PASSAGE),
        (1, None),
    ]
    docs = corpus(rows * 2)
    clean_df = drop_contaminated(docs, corpus([(1, PASSAGE.upper())], BENCHMARK_SCHEMA))
    assert clean_df.columns == docs.columns
    assert row_multiset(clean_df.select("doc_id", "text")) == row_multiset(
        [rows[1], rows[2], rows[4]] * 2
    )


def test_handles_empty_benchmark_or_documents(corpus):
    assert collect_results(
        find_contamination(corpus([(1, PASSAGE)]), corpus([], BENCHMARK_SCHEMA))
    ) == [(1, 13, 0, [], False)]
    assert find_contamination(
        corpus([]), corpus([(1, PASSAGE)], BENCHMARK_SCHEMA)
    ).isEmpty()
