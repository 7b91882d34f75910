"""Tests for language identification, using a reference n-gram backoff implementation and held-out texts."""

import math
from collections import Counter

import pytest
import regex

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_document,
    prose,
)
from tests.support import row_multiset
from wattloom.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from wattloom.sources.storage import materialize

TRAINING_ROWS = [
    (lang, prose(seed, 60 + 5 * (lang == "lé"), lang))
    for lang in SYLLABLES
    for seed in range(4)
]


@pytest.fixture(scope="module")
def model(corpus):
    invalid_rows = [
        make_document(1, "zzz", None),
        make_document(2, None, "xx"),
        make_document(3, "12 !", "yy"),
    ]
    training_df = corpus(
        [make_document(0, text, lang) for lang, text in TRAINING_ROWS] + invalid_rows,
        DOCUMENTS_SCHEMA,
    )
    return materialize(train_language_model(training_df), "model")


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) + 1 - order)]
        if order
        else [word]
    )


def reference_scores(text: str) -> dict[str, float]:
    counts = {(lang, order): Counter() for lang in SYLLABLES for order in range(5)}
    for (lang, order), counter in counts.items():
        for word in regex.findall(
            r"\p{L}+",
            " ".join(
                sample for label, sample in TRAINING_ROWS if label == lang
            ).lower(),
        ):
            counter.update(features(word, order))
    words = regex.findall(r"\p{L}+", text.lower())
    log_prob_sums = Counter()
    for word in words:
        for order in (0, 4, 3, 2, 1):
            if known := [
                ngram
                for ngram in features(word, order)
                if any(counts[lang, order][ngram] for lang in SYLLABLES)
            ]:
                for lang in SYLLABLES:
                    lang_counts = counts[lang, order]
                    log_prob_sums[lang] += sum(
                        math.log10(lang_counts[ngram] / lang_counts.total() or 1e-7)
                        for ngram in known
                    ) / len(known)
                break
    likelihoods = {lang: 10 ** (log_prob_sums[lang] / len(words)) for lang in SYLLABLES}
    return {
        lang: value / sum(likelihoods.values()) for lang, value in likelihoods.items()
    }


def test_scores_match_reference_backoff(corpus, model):
    texts = [
        "kakitamonoku",
        "qqkaqq xxéxx",
        "Kaki, l'eauvu ЖИРА! 漢字",
        "ж",
        f"{prose(0, 5)} {prose(0, 4, 'lé')}",
    ]
    for row in identify_languages(corpus(enumerate(texts)), model).collect():
        expected = reference_scores(row.text)
        assert (row.lang_pred, row.score) == (
            max(expected, key=expected.get),
            pytest.approx(max(expected.values())),
        )


def test_classifies_held_out_texts_regardless_of_labels(corpus, model):
    rows = [
        make_document(0, prose(seed, 6, lang), "wrong", lang)
        for lang in SYLLABLES
        for seed in range(50, 80)
    ]
    assert (
        identify_languages(corpus(rows, DOCUMENTS_SCHEMA), model)
        .where("lang_pred != source")
        .isEmpty()
    )


def test_returns_prediction_for_every_edge_case_row(corpus, model):
    rows = identify_languages(
        corpus([*EDGE_CASE_TEXTS, (1, "12 + \u0301 3!"), (2, "漢字")]), model
    ).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in rows}
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score <= 1 and row.words == "extra" for row in rows
    )
    assert (
        predictions[-1]
        == predictions[-2]
        == predictions[-3]
        == predictions[1]
        == ("und", 0)
    )
    assert predictions[-7][0] == "ka"
    assert predictions[2] == ("lé", pytest.approx(1 / 3))


def test_filter_keeps_only_high_confidence_texts(corpus, model):
    rows = [
        (1, prose(0, 30)),
        (2, " ".join(prose(0, 30, lang) for lang in SYLLABLES)),
        (3, "123"),
        (4, None),
    ]
    assert row_multiset(
        filter_by_language_score(corpus(rows), model).select("doc_id", "score")
    ) == row_multiset([(1, "extra")])


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(corpus):
    empty_model = train_language_model(corpus([], DOCUMENTS_SCHEMA))
    docs = corpus([(1, "kaki"), (2, "12")])
    assert row_multiset(
        identify_languages(docs, empty_model).select("lang_pred", "score")
    ) == {("und", 0): 2}
    assert row_multiset(
        filter_by_language_score(docs, empty_model).select("doc_id")
    ) == {(1,): 1}
    assert identify_languages(corpus([]), empty_model).isEmpty()


def test_rejects_model_too_large_to_broadcast(corpus, model):
    with pytest.raises(ValueError, match="too large"):
        identify_languages(corpus([]), model, max_model_rows=10)
