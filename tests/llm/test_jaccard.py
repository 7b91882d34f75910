"""Tests for the Jaccard similarity join against brute force, plus unit tests for its two pruning optimizations."""

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import row_multiset
from wattloom.llm import jaccard, shingles
from wattloom.llm.jaccard import drop_near_duplicates, jaccard_join
from wattloom.llm.prefix_index import scan_posting_list
from wattloom.llm.set_families import SharedSet, build_family, count_overlaps


def make_near_duplicates() -> list[tuple]:
    """Build exact duplicates, variants above and below the threshold, a long chain, and texts sharing a passage."""
    rng, texts = random.Random(1), []
    for seed in range(100, 106):
        for _ in range(25):
            words = prose(seed, 100).split()[: rng.randint(70, 100)]
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice("abc")
            texts.append(" ".join(words))
    chain = prose(200, 400).split()
    texts += [" ".join(chain[start : start + 84]) for start in range(0, 300, 10)]
    texts += [f"{prose(300, 48)} {prose(301 + i, i % 25)}" for i in range(60)]
    texts += [prose(400, 20)] * 60 + ["A b", "a\tB\n", "a b c", "É", "é"]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("tile", [1024, 3])
def test_links_and_components_match_brute_force_for_any_tile_size(corpus, tile):
    rows = make_near_duplicates() + EDGE_CASE_TEXTS
    assert row_multiset(jaccard_join(corpus(rows), tile=tile)) == row_multiset(
        brute_force.jaccard_join(rows)
    )


def test_large_cluster_avoids_all_pairs_comparison_when_not_counting_links(corpus):
    rows = [
        (-i, f"{prose(500, 60)} variant{i}") for i in range(1, 601)
    ] + make_near_duplicates()
    rows += [
        (2000 + n_words, " ".join(prose(500, 60).split()[:n_words]))
        for n_words in (20, 38, 48)
    ]
    with mock.patch.object(jaccard, "_links", wraps=jaccard._links) as links_spy:
        result_df = jaccard_join(corpus(rows), tile=3, count_links=False)
    assert row_multiset(result_df) == row_multiset(
        (*row[:3], row[4]) for row in brute_force.jaccard_join(rows)
    )
    assert (
        sum(call.args[1].count() for call in links_spy.call_args_list)
        < 200 * 199 / 2 / 10
    )


def test_bucket_count_scales_with_text_size_without_changing_shingle_sets(corpus):
    rows = make_near_duplicates() + EDGE_CASE_TEXTS
    docs = corpus(rows)
    n_bytes = sum(len((text or "").encode()) for _, text in rows)

    def collect_shingle_sets() -> list[str]:
        return sorted(
            map(repr, shingles.find_shared_shingles(docs, 5, Fraction(3, 4)).collect())
        )

    baseline = collect_shingle_sets()
    with mock.patch.object(shingles, "BUCKET_TEXT_BYTES", 500):
        assert 0 <= shingles.bucket_count(docs) - n_bytes / 500 < 2
        assert collect_shingle_sets() == baseline


def test_similarity_threshold_is_inclusive(corpus):
    rows = [(1, "a b c"), (2, "a b c d e"), (3, "p q r s"), (4, "p q r s t u v")]
    result_df = jaccard_join(corpus(rows), shingle_words=1, threshold=0.6)
    assert row_multiset(result_df) == row_multiset(
        [(1, 3, 1, 1, 2), (2, 5, 1, 1, 2), (3, 4, 3, 0, 1), (4, 7, 4, 0, 1)]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(corpus):
    text = prose(1, 60)
    docs = corpus(
        [
            (7, text),
            (None, text),
            (8, None),
            (7, "a"),
            *[(3, f"{text} more"), (9, None)] * 2,
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, f"{text} more"), (8, None), (9, None), (7, "a")]
    assert row_multiset(
        deduplicated_df.select("doc_id", "text", "row_key")
    ) == row_multiset((*row, "extra") for row in expected)


def test_empty_input_returns_empty_output(corpus):
    assert jaccard_join(corpus([])).isEmpty()


def test_rejects_invalid_threshold(corpus):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(corpus([]), threshold=0)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 8), st.integers(0, 10)), max_size=25))
def test_block_skipping_finds_all_candidate_pairs(bounds):
    entries = sorted(
        ((size, max_size, i) for i, (size, max_size) in enumerate(bounds)),
        key=lambda e: (e[0], -e[1]),
    )
    pairs = combinations(enumerate(bounds), 2)
    assert sorted(scan_posting_list(entries)) == [
        (i, j) for (i, a), (j, b) in pairs if a[0] <= b[1] and b[0] <= a[1]
    ]


@settings(deadline=None)
@given(*[st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=5)] * 2)
def test_family_overlap_counts_match_intersection_sizes(left, right):
    def make_family(sets):
        members = [
            SharedSet(bytes([i]), 1, len(values), np.array(sorted(values)))
            for i, values in enumerate(sets)
        ]
        return build_family(members, Fraction(3, 4))

    assert count_overlaps(make_family(left), make_family(right)).tolist() == [
        [len(a & b) for b in right] for a in left
    ]
