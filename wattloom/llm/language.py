"""Word-based language identification with backoff to progressively shorter character n-grams.

Based on Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification", 2016.
A word is a lowercased sequence of letters and combining marks.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    sum_rows,
    take_rows,
)
from wattloom.llm.documents import (
    TEXT,
    ColumnBatch,
    map_batches,
    apply_text_udf,
    iter_text_slices,
    expand_struct,
)
from wattloom.llm.words import Words, split_words
from wattloom.operators.joins import join_lookup
from wattloom.sources.storage import materialize

UNDETERMINED_LANG = "und"
# A feature's `order` is its n-gram length. Whole words use this sentinel value.
WHOLE_WORD_ORDER = 0
MAX_MODEL_ROWS = 4_000_000
MIN_SCORE = 0.65


def _tokenize_letters(texts: pa.Array) -> Words:
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    has_non_letters = pc.invert(pc.utf8_is_alpha(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(has_non_letters), r"^\pM+|[^\pL\pM]\PL*", " "
    )
    return words.rewritten(pc.replace_with_mask(lowercased, has_non_letters, cleaned))


def _char_ngrams(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of `words` and the word index of each. Words are space-padded for order 2 and up.

    N-grams that start `order` characters apart are contiguous, so they are built as views of the word buffer.
    """
    padding = " " if order > 1 else ""
    padded = pc.binary_join_element_wise(padding, words.cast(pa.string()), padding, "")
    data = padded.buffers()[2][: pc.sum(pc.binary_length(padded)).as_py()]
    char_starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    char_offsets = np.append(char_starts, len(data)).astype(np.int32)
    char_to_word = lengths_to_row_indices(pc.utf8_length(padded).to_numpy())
    ngrams, word_indices = [], []
    for shift in range(min(order, len(char_offsets))):
        offsets = char_offsets[shift::order].copy()
        start_word = char_to_word[shift::order][: len(offsets) - 1]
        end_word = char_to_word[shift + order - 1 :: order]
        ngrams.append(
            pa.StringArray.from_buffers(
                len(offsets) - 1, pa.py_buffer(offsets), data
            ).filter(start_word == end_word)
        )
        word_indices.append(start_word[start_word == end_word])
    return pa.concat_arrays(ngrams), np.concatenate(word_indices)


def _split_by_language(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            rows = batch.filter(pc.equal(batch["lang"], language))
            yield from (
                (language, rows[row_slice])
                for row_slice in iter_text_slices(rows[column])
            )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for language, rows in _split_by_language(batches, TEXT):
        words = _tokenize_letters(rows[TEXT])
        counts = np.bincount(words.ids, minlength=len(words.vocabulary))
        yield {
            "lang": pa.repeat(language, len(counts)),
            "feature": words.vocabulary,
            "count": counts,
        }


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[ColumnBatch]:
    for language, rows in _split_by_language(batches, "feature"):
        for order in range(1, max_order + 1):
            ngrams, word_indices = _char_ngrams(rows["feature"], order)
            encoded = ngrams.dictionary_encode()
            counts = np.bincount(
                encoded.indices.to_numpy(), rows["count"].to_numpy()[word_indices]
            ).astype(np.int64)
            yield {
                "lang": pa.repeat(language, len(counts)),
                "order": np.full(len(counts), order),
                "feature": encoded.dictionary,
                "count": counts,
            }


def train_language_model(
    labelled: DataFrame, max_order: int = 4, min_share: float = 1e-6
) -> DataFrame:
    """Count words and n-grams per `lang` and return a model table of `lang, order, feature, count, weight`.

    Only features with a relative frequency of at least `min_share` within their language and order are kept,
    so each language has at most `1 / min_share` features per order regardless of corpus size. Rarer words are
    scored by their n-grams. The weight is the log10 ratio of a feature's frequency to the frequency assumed
    for unknown features, `min_share / 10`. Rows with a null text or language are ignored, and duplicate rows
    are counted each time.
    """
    total_count = F.sum("count").alias("count")
    texts = labelled.select(
        F.col("lang").cast("string"), F.col(TEXT).cast("string")
    ).dropna()
    word_counts = map_batches(
        texts, _count_words, "lang string, feature string, count long"
    )
    word_counts = word_counts.groupBy("lang", "feature").agg(total_count)
    ngram_counts = map_batches(
        word_counts,
        partial(_count_ngrams, max_order=max_order),
        "lang string, order int, feature string, count long",
    )
    ngram_counts = ngram_counts.groupBy("lang", "order", "feature").agg(total_count)
    counts = materialize(
        ngram_counts.unionByName(
            word_counts.withColumn("order", F.lit(WHOLE_WORD_ORDER))
        ),
        "language-counts",
    )
    totals = materialize(
        counts.groupBy("lang", "order").agg(F.sum("count").alias("total")),
        "language-totals",
    )
    frequency = F.col("count") / F.col("total")
    model = join_lookup(counts, totals, ["lang", "order"], spread_by=["feature"]).where(
        frequency >= min_share
    )
    return model.select(
        *counts.columns,
        (F.log10(frequency) - math.log10(min_share / 10)).alias("weight"),
    )


def _load_model(model: DataFrame, max_rows: int) -> tuple[list[str], dict[int, tuple]]:
    """Collect the model, returning the languages by descending word count and the features and weights per order."""
    if (n_rows := model.count()) > max_rows:
        raise ValueError(
            f"a model of {n_rows} rows is too large to broadcast: train it with a larger min_share"
        )
    table = model.toArrow().sort_by([("feature", "ascending"), ("lang", "ascending")])
    word_totals = (
        table.filter(pc.field("order") == WHOLE_WORD_ORDER)
        .group_by("lang")
        .aggregate([("count", "sum")])
    )
    totals_by_lang = dict(
        zip(word_totals["lang"].to_pylist(), word_totals["count_sum"].to_pylist())
    )
    languages = sorted(
        table["lang"].unique().to_pylist(),
        key=lambda name: (-totals_by_lang.get(name, 0), name),
    )
    features_by_order = {}
    for order in sorted(
        table["order"].unique().to_pylist(),
        key=lambda order: (order != WHOLE_WORD_ORDER, -order),
    ):
        rows = table.filter(pc.field("order") == order)
        features, counts = pc.value_counts(rows["feature"]).flatten()
        lang_indices = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
        features_by_order[order] = (
            features,
            lengths_to_offsets(counts.to_numpy()),
            lang_indices,
            rows["weight"].to_numpy(),
        )
    return languages, features_by_order


def _word_weights(
    vocabulary: pa.Array, n_languages: int, features_by_order: dict[int, tuple]
) -> np.ndarray:
    """Return the mean weight of each word's known features per language, backing off until an order has a match."""
    scores = np.zeros((n_languages, len(vocabulary)))
    unscored = np.arange(len(vocabulary))
    for order, (features, offsets, lang_indices, weights) in features_by_order.items():
        if not len(unscored):
            break
        words = vocabulary.take(unscored)
        ngrams, word_indices = (
            (words, np.arange(len(words)))
            if order == WHOLE_WORD_ORDER
            else _char_ngrams(words, order)
        )
        feature_indices = pc.index_in(ngrams, features).fill_null(-1).to_numpy()
        word_indices = word_indices[feature_indices >= 0]
        entries, entry_offsets = take_rows(
            offsets, feature_indices[feature_indices >= 0]
        )
        flat_indices = lang_indices[entries] * np.int64(len(words)) + np.repeat(
            word_indices, np.diff(entry_offsets)
        )
        sums = np.bincount(
            flat_indices, weights[entries], n_languages * len(words)
        ).reshape(n_languages, -1)
        n_known = np.bincount(word_indices, minlength=len(words))
        scores[:, unscored] = sums / np.maximum(n_known, 1)
        unscored = unscored[n_known == 0]
    return scores


def _predict(
    texts: pa.Array, languages: list[str], features_by_order: dict[int, tuple]
) -> ColumnBatch:
    if not languages:
        return {
            "lang_pred": [UNDETERMINED_LANG] * len(texts),
            "score": np.zeros(len(texts)),
        }
    words = _tokenize_letters(texts)
    weights = _word_weights(words.vocabulary, len(languages), features_by_order)
    means = np.array(
        [sum_rows(row[words.ids], words.offsets) for row in weights]
    ) / np.maximum(words.lengths, 1)
    has_letters = words.lengths > 0
    return {
        "lang_pred": pa.array([*languages, UNDETERMINED_LANG]).take(
            np.where(has_letters, means.argmax(0), len(languages))
        ),
        "score": has_letters / (10 ** (means - means.max(0))).sum(0),
    }


def _build_prediction_column(
    model: DataFrame, max_rows: int
) -> tuple[Column, list[str]]:
    languages, features_by_order = _load_model(model, max_rows)
    broadcast_features = model.sparkSession.sparkContext.broadcast(features_by_order)
    prediction = apply_text_udf(
        lambda texts: _predict(texts, languages, broadcast_features.value),
        "lang_pred string, score double",
    )
    return prediction, languages


def identify_languages(
    docs: DataFrame, model: DataFrame, max_model_rows: int = MAX_MODEL_ROWS
) -> DataFrame:
    """Add `lang_pred` and `score` columns, computed from each row's full text without a shuffle.

    The prediction is the language with the highest mean word weight, and `score` is its normalized per-word
    likelihood: near 1 for monolingual text and near 0.5 for an even mix of two languages. Ties, such as for an
    unknown script, are broken by most training words and then by language name. The result is `und` with
    score 0 if the text is null or has no letters, or if the model is empty. Duplicate rows get the same result,
    and empty input gives empty output. Existing columns with these names are overwritten. Raises `ValueError`
    if the model has more than `max_model_rows` rows.
    """
    return expand_struct(docs, _build_prediction_column(model, max_model_rows)[0])


def filter_by_language_score(
    docs: DataFrame,
    model: DataFrame,
    min_score: float = MIN_SCORE,
    max_model_rows: int = MAX_MODEL_ROWS,
) -> DataFrame:
    """Return rows with a language score of at least `min_score`, unchanged. Texts with no letters are always dropped.

    An empty model cannot score any language, so it keeps every text that contains a letter.
    """
    prediction, languages = _build_prediction_column(model, max_model_rows)
    if not languages:
        return docs.where(F.col(TEXT).rlike(r"\p{L}"))
    return docs.where(prediction["score"] >= max(min_score, math.ulp(0)))
