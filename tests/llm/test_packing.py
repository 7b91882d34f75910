"""Tests for best-fit bin packing against an exhaustive bin search, and for sequence packing invariants."""

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_document, prose
from tests.support import row_multiset
from wattloom.llm.packing import (
    best_fit,
    fill_sequences,
    pack_documents,
    pack_sequences,
)
from wattloom.llm.queries import tokenizer_path

ITEMS_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
LABELS = st.none() | st.integers(0, 4)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10), LABELS, LABELS), min_size=1, max_size=40))
def test_best_fit_selects_fullest_compatible_bin(pieces):
    bins, expected = [], []
    for length, *labels in pieces:
        piece_labels = {
            (kind, label) for kind, label in enumerate(labels) if label is not None
        }
        candidates = [
            (-used, i)
            for i, (used, bin_labels) in enumerate(bins)
            if used + length <= 10 and not piece_labels & bin_labels
        ]
        _, bin_index = min(candidates, default=(0, len(bins)))
        used, bin_labels = bins[bin_index] if candidates else (0, set())
        bins[bin_index : bin_index + 1] = [(used + length, bin_labels | piece_labels)]
        expected.append((bin_index, used))
    assert list(best_fit(*zip(*pieces), 10)) == expected


def test_packing_is_complete_conflict_free_and_dense_with_skewed_source_and_cluster(
    corpus,
):
    rng = random.Random(0)
    items = [
        (
            i,
            rng.randint(1, 130),
            rng.choice(["hot", f"s{i % 20}", None]),
            rng.choice([-1, i, None]),
        )
        for i in range(1500)
    ]
    items += [
        (None, 5, "hot", 1),
        (-1, 10_001, None, None),
        (-2, None, "a", 1),
        (-3, 0, "a", 1),
        *[items[0]] * 3,
    ]
    pieces = pack_sequences(
        corpus(items, ITEMS_SCHEMA), capacity=100, pool_pieces=500
    ).collect()
    assert row_multiset(pieces) == row_multiset(
        pack_sequences(corpus(items[::-1], ITEMS_SCHEMA).repartition(5), 100, 500)
    )
    expected = [
        (doc_id, start, min(100, n - start))
        for doc_id, n, *_ in items
        for start in range(0, n or 0, 100)
    ]
    assert row_multiset(
        (piece.doc_id, piece.token_start, piece.n_tokens) for piece in pieces
    ) == row_multiset(expected)

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        preceding = sequences[piece.sequence_id]
        assert (
            piece.offset
            == sum(other.n_tokens for other in preceding)
            <= 100 - piece.n_tokens
        )
        for label in ("source", "cluster"):
            assert piece[label] is None or piece[label] not in {
                other[label] for other in preceding
            }
        preceding.append(piece)
    assert sum(piece.n_tokens for piece in pieces) > 0.9 * 100 * len(sequences)
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 600


def test_pack_documents_preserves_token_counts_and_separates_duplicates(corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    actual = Counter()
    pieces = pack_documents(
        corpus(
            [make_document(*row, source=None) for row in EDGE_CASE_TEXTS],
            DOCUMENTS_SCHEMA,
        ),
        tokenizer_path(),
    )
    for doc_id, text in EDGE_CASE_TEXTS:
        expected[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    sequence_by_doc = {}
    for piece in pieces.collect():
        actual[piece.doc_id] += piece.n_tokens
        sequence_by_doc[piece.doc_id] = piece.sequence_id
    assert actual == expected
    assert sequence_by_doc[-(2**63)] != sequence_by_doc[2**63 - 1]


def test_fill_sequences_places_all_tokens_at_packed_offsets(corpus):
    rows = [(i, prose(i, i)) for i in range(60)] + EDGE_CASE_TEXTS
    docs = corpus(
        [make_document(*row, source=row[1] and row[1][:2]) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    sequences = fill_sequences(docs, tokenizer_path(), end_id=1, capacity=100).collect()
    pieces = [(sequence, piece) for sequence in sequences for piece in sequence.pieces]
    placements_df = pack_documents(docs, tokenizer_path(), 100).select(
        "sequence_id", *pieces[0][1].asDict()
    )
    assert row_multiset(
        (sequence.sequence_id, *piece) for sequence, piece in pieces
    ) == row_multiset(placements_df)
    assert all(
        len(sequence.ids) == sum(piece.n_tokens for piece in sequence.pieces) <= 100
        for sequence in sequences
    )

    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    expected = (
        (doc_id, start, *ids[start : start + 100])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 100)
    )
    actual = (
        (doc_id, start, *sequence.ids[offset : offset + n])
        for sequence, (doc_id, start, n, offset) in pieces
    )
    assert row_multiset(actual) == row_multiset(expected)


def test_custom_cluster_column_separates_near_duplicates(corpus):
    rows = [(1, "a b c", None, 1), (2, "a b d", None, 1), (3, "e f", None, 3)]
    docs = corpus(rows, "doc_id long, text string, source string, component_id long")
    pieces = pack_documents(docs, tokenizer_path(), cluster="component_id")
    sequence_by_doc = dict(pieces.select("doc_id", "sequence_id").collect())
    assert (
        sequence_by_doc[1] != sequence_by_doc[2]
        and len(set(sequence_by_doc.values())) == 2
    )


def test_empty_input_returns_empty_output(corpus):
    assert pack_sequences(corpus([], ITEMS_SCHEMA)).isEmpty()
    assert fill_sequences(
        corpus([], DOCUMENTS_SCHEMA), tokenizer_path(), end_id=1
    ).isEmpty()
