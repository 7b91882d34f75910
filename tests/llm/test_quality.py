"""Tests for quality scoring: CRF inference and base counts against brute force, and keep/drop decisions."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import row_multiset
from wattloom.llm import crf
from wattloom.llm.quality import (
    BASE_COUNTS,
    PRIOR_MODEL,
    content_text,
    score_quality,
    train_line_model,
    train_on_annotated_lines,
)

LABELS_SCHEMA = "doc_id long, quality int"
ANNOTATED_SCHEMA = "text string, content_lines array<boolean>"


def menu(seed: int, n_words: int) -> str:
    """Lines of links, made up for the test."""
    return prose(seed, n_words).replace(" ", " | ").replace(".", "")


@pytest.mark.parametrize("length", range(1, 8))
def test_viterbi_and_forward_backward_match_path_enumeration(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=length)
    transitions = rng.normal(size=(2, 2))
    paths = np.array(list(product([0, 1], repeat=length)))
    transition_counts = np.array(
        [
            [list(pairwise(path)).count(pair) for pair in product([0, 1], repeat=2)]
            for path in paths
        ]
    )
    path_weights = np.exp(paths @ emissions + transition_counts @ transitions.ravel())
    assert (
        crf.viterbi(emissions.tolist(), transitions.tolist())
        == paths[path_weights.argmax()].tolist()
    )
    marginals, expected_counts = crf.forward_backward(emissions[:, None], transitions)
    np.testing.assert_allclose(
        marginals[:, 0], path_weights @ paths / path_weights.sum()
    )
    np.testing.assert_allclose(
        expected_counts.ravel(), path_weights @ transition_counts / path_weights.sum()
    )


def test_learned_transitions_improve_accuracy_on_noisy_features():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random((40, 200)) < 0.08, axis=0) % 2
    features = np.stack(
        [np.ones(labels.shape), labels + rng.normal(0, 0.6, labels.shape)], axis=2
    )
    model = crf.fit(
        features[:, :100],
        labels[:, :100],
        crf.LinearChainCRF(np.zeros(2), np.zeros((2, 2))),
    )
    decoded = [
        crf.viterbi(emissions, model.transitions)
        for emissions in (features[:, 100:] @ model.weights).T.tolist()
    ]
    assert (
        np.mean(np.transpose(decoded) == labels[:, 100:])
        > 0.88
        > 0.82
        > np.mean((features[..., 1] > 0.5) == labels)
    )


def test_base_counts_match_brute_force(corpus):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "é<", "\n", "\r\n", " ", "#b\t"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(200)))) for i in range(200)
    ] + EDGE_CASE_TEXTS
    scored_df = score_quality(corpus(rows), PRIOR_MODEL)
    expected = row_multiset(
        (doc_id, *brute_force.base_counts(text), "extra") for doc_id, text in rows
    )
    assert row_multiset(scored_df.select("doc_id", *BASE_COUNTS, "words")) == expected
    assert row_multiset(
        scored_df.where("n_words = 0").select("content_share", "kept")
    ).keys() == {(0, False)}


def test_base_rules_at_threshold_boundaries(corpus):
    repetitive_text = f"{prose(1, 15)} {prose(2, 70)} {prose(1, 15)}"
    rows = [
        (1, prose(1, 19)),
        (2, prose(1, 20)),
        (3, repetitive_text),
        (4, repetitive_text.replace(prose(2, 70), prose(2, 69))),
    ]
    scored_df = score_quality(corpus(rows), PRIOR_MODEL).select(
        "doc_id", "base_failed", "kept"
    )
    assert row_multiset(scored_df) == row_multiset(
        [(1, True, False), (2, False, True), (3, False, True), (4, True, False)]
    )


def test_trained_crf_extracts_main_content(corpus):
    training_rows = [
        (i, (menu if i % 3 == 0 else prose)(i, 100)) for i in range(90)
    ] + EDGE_CASE_TEXTS
    labels = [(i, int(i % 3 > 0)) for i in range(90)] + [
        (-1, 1),
        (-2, 0),
        (None, 1),
        (1, None),
        (0, 1),
    ]
    model = train_line_model(
        corpus(training_rows), corpus(labels, LABELS_SCHEMA), max_lines=640
    )
    assert not np.allclose(model.weights, PRIOR_MODEL.weights)
    pages = [
        (n, f"{menu(101, 24)}\n\n{prose(102, n)}\n{menu(103, 12)}") for n in (96, 24)
    ]
    scored_df = score_quality(corpus([*pages, (0, None)]), model).select(
        "doc_id", "kept", content_text()
    )
    assert row_multiset(scored_df) == row_multiset(
        [(96, True, prose(102, 96)), (24, False, prose(102, 24)), (0, False, None)]
    )


def test_training_on_annotated_lines_corrects_prior_model_errors(corpus):
    def make_page(seed: int) -> tuple[str, list[bool]]:
        """An article between short notices that read like sentences, made up for the test."""
        boilerplate = [prose(1000 * seed + i, 3) for i in range(5)]
        text = "\n".join([*boilerplate[:2], "", prose(seed, 72), *boilerplate[2:]])
        return text, [False] * 3 + [True] * 6 + [False] * 3

    invalid_rows = [
        (None, [True]),
        ("a\nb", [True]),
        ("a\nb", [True, None]),
        ("a", None),
        ("", [False]),
    ]
    model = train_on_annotated_lines(
        corpus(
            [*map(make_page, range(1, 40)), make_page(1), *invalid_rows],
            ANNOTATED_SCHEMA,
        )
    )
    held_out = dict(map(make_page, range(40, 60)))
    docs = corpus(held_out.items(), ANNOTATED_SCHEMA)
    trained_preds, prior_preds = (
        score_quality(docs, line_model).select("text", "content_lines").collect()
        for line_model in (model, PRIOR_MODEL)
    )
    assert dict(trained_preds) == held_out != dict(prior_preds)


def test_empty_training_data_falls_back_to_prior_model(corpus):
    assert train_on_annotated_lines(corpus([], ANNOTATED_SCHEMA)) is PRIOR_MODEL
    assert (
        train_line_model(corpus(EDGE_CASE_TEXTS), corpus([], LABELS_SCHEMA))
        is PRIOR_MODEL
    )
    assert train_line_model(corpus([]), corpus([(1, 1)], LABELS_SCHEMA)) is PRIOR_MODEL
    assert score_quality(corpus([]), PRIOR_MODEL).isEmpty()
