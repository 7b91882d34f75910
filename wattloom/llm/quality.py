"""Quality filtering: label lines with a conditional random field (CRF) and filter documents by content share.

Words are split on ASCII whitespace and lines on line feeds. Blank lines are skipped.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm import crf
from wattloom.llm.arrays import (
    from_list_array,
    lookup_sorted,
    lengths_to_offsets,
    lengths_to_row_indices,
    sum_rows,
    to_list_array,
)
from wattloom.llm.documents import (
    DOC_ID,
    TEXT,
    ColumnBatch,
    map_batches,
    apply_text_udf,
    iter_text_slices,
    expand_struct,
)
from wattloom.llm.words import HASH_MULTIPLIER, Words, split_words, window_hashes

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Line features and their prior weights for the content label, which training on labelled lines updates.
PRIOR_WEIGHTS = {
    "constant": 0.0,
    "log_words": 0.5,
    "log_word_length": 0.0,
    "starts_with_capital": 0.5,
    "ends_sentence": 1.0,
    "symbol_share": -8.0,
    "non_letter_share": -4.0,
    "capital_word_share": -3.0,
    "letterless_word_share": -4.0,
    "stutter_share": -4.0,
    "repeated_share": -1.0,
    "is_duplicate": -4.0,
}
PRIOR_MODEL = crf.LinearChainCRF(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)
# Each training sequence concatenates runs of consecutive lines from different documents.
RUN_LINES, CHAIN_LINES = 4, 32


@dataclass(frozen=True)
class LineMetrics:
    """Per-line base counts and features for a batch of texts, with the offset of each text's first line."""

    offsets: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def _flag_repeated_words(words: Words, text_offsets: np.ndarray) -> np.ndarray:
    """Flag words in an n-gram that occurs more than once in the same text. N-grams are compared by 64-bit hash."""
    hashes, starts = window_hashes(
        (words.ids.astype(np.uint64) + 1) * HASH_MULTIPLIER, text_offsets, REPEAT_WINDOW
    )
    hashes += lengths_to_row_indices(
        np.maximum(np.diff(text_offsets) - REPEAT_WINDOW + 1, 0)
    ).view(np.uint64)
    sorted_hashes = np.sort(hashes)
    starts = starts[
        lookup_sorted(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], hashes
        )[0]
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[starts + shift] = True
    return is_repeated


def _flag_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    keys = (
        lengths_to_row_indices(np.diff(offsets)) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def measure_lines(texts: pa.Array) -> LineMetrics:
    """Split texts into lines and compute each line's base counts and features."""
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    offsets = lengths_to_offsets(lines_by_text.value_lengths().to_numpy())
    words = split_words(lines)

    def sum_per_line(vocab_values: pa.Array) -> np.ndarray:
        return sum_rows(np.asarray(vocab_values)[words.ids], words.offsets)

    word_lengths = pc.utf8_length(words.vocabulary)
    non_letter_counts = pc.count_substring_regex(words.vocabulary, r"[^\pL\pM]")
    counts = {
        "n_words": words.lengths,
        "word_chars": sum_per_line(word_lengths),
        "n_symbols": sum_per_line(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": _flag_duplicate_lines(lines, offsets) & (words.lengths > 0),
        "n_repeat_words": sum_rows(
            _flag_repeated_words(words, words.offsets[offsets]), words.offsets
        ),
    }
    repeats_previous_word = np.diff(words.ids, prepend=-1) == 0
    repeats_previous_word[words.offsets[:-1][words.lengths > 0]] = False
    n_words = np.maximum(words.lengths, 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    features = {
        "constant": np.ones(len(lines)),
        "log_words": np.log(n_words),
        "log_word_length": np.log(n_chars / n_words),
        "starts_with_capital": pc.match_substring_regex(lines, r"^\s*\p{Lu}"),
        "ends_sentence": pc.match_substring_regex(
            lines, r"""[\pL\pM\pN)][.!?。؟।]["'”»)]?\s*$"""
        ),
        "symbol_share": counts["n_symbols"] / n_chars,
        "non_letter_share": sum_per_line(non_letter_counts) / n_chars,
        "capital_word_share": sum_per_line(pc.utf8_is_upper(words.vocabulary))
        / n_words,
        "letterless_word_share": sum_per_line(pc.equal(non_letter_counts, word_lengths))
        / n_words,
        "stutter_share": sum_rows(repeats_previous_word, words.offsets) / n_words,
        "repeated_share": counts["n_repeat_words"] / n_words,
        "is_duplicate": counts["n_dup_lines"],
    }
    return LineMetrics(
        offsets,
        counts,
        np.column_stack([np.asarray(features[name]) for name in PRIOR_WEIGHTS]),
    )


Labeller = Callable[[pa.RecordBatch, LineMetrics], np.ndarray]


def _labels_from_documents(rows: pa.RecordBatch, lines: LineMetrics) -> np.ndarray:
    return (
        np.repeat(np.asarray(rows["is_good"]), np.diff(lines.offsets))
        & ~lines.counts["n_dup_lines"]
    )


def _labels_from_annotations(rows: pa.RecordBatch, _: LineMetrics) -> np.ndarray:
    return from_list_array(rows["content_lines"])[0]


def _extract_labelled_lines(
    batches: Iterator[pa.RecordBatch], label: Labeller
) -> Iterator[ColumnBatch]:
    for rows in (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch[TEXT])
    ):
        lines = measure_lines(rows[TEXT])
        nonblank_indices = np.flatnonzero(lines.counts["n_words"])
        text_indices = lengths_to_row_indices(np.diff(lines.offsets))[nonblank_indices]
        yield {
            "document": rows["document"].take(text_indices),
            "line": nonblank_indices - lines.offsets[text_indices],
            "features": to_list_array(
                lines.features[nonblank_indices].ravel(),
                np.arange(len(nonblank_indices) + 1) * len(PRIOR_WEIGHTS),
            ),
            "is_content": label(rows, lines)[nonblank_indices],
        }


def _fit_crf(
    texts: DataFrame, label: Labeller, run_length: int, max_lines: int
) -> crf.LinearChainCRF:
    """Fit the CRF on sequences built by concatenating hash-sampled runs of consecutive lines."""
    schema = "document long, line long, features array<double>, is_content boolean"
    lines = map_batches(texts, partial(_extract_labelled_lines, label=label), schema)
    run_hash = F.xxhash64("document", F.floor(F.col("line") / run_length))
    table = lines.orderBy(run_hash, "line").limit(max_lines).toArrow()
    if not len(table):
        return PRIOR_MODEL
    n_steps = min(CHAIN_LINES, len(table))
    table = table[: len(table) // n_steps * n_steps]
    features = (
        from_list_array(table["features"])[0]
        .reshape(-1, n_steps, len(PRIOR_WEIGHTS))
        .swapaxes(0, 1)
        .copy()
    )
    return crf.fit(
        features,
        table["is_content"].to_numpy().reshape(-1, n_steps).T.astype(np.int64),
        PRIOR_MODEL,
    )


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 32_000,
) -> crf.LinearChainCRF:
    """Fit the CRF on at most `max_lines` lines from at most `max_documents` documents, sampled by hash.

    `labels` maps `doc_id` to a `quality` of 1 or 0; conflicting labels resolve to the lower value. Lines of a
    good document are labelled content unless they duplicate an earlier line, and lines of a bad document are
    labelled boilerplate. Short runs of lines from different documents are concatenated so that the CRF sees
    transitions between the two classes, as in a web page. Null labels are ignored. Returns `PRIOR_MODEL` if
    there is no training data.
    """
    doc_labels = (
        labels.select(DOC_ID, "quality")
        .dropna()
        .groupBy(DOC_ID)
        .agg((F.min("quality") > 0).alias("is_good"))
    )
    sample = doc_labels.orderBy(F.xxhash64(DOC_ID), DOC_ID).limit(max_documents)
    texts = docs.select(DOC_ID, F.col(TEXT).cast("string")).join(
        F.broadcast(sample), DOC_ID
    )
    texts = texts.select(F.xxhash64(DOC_ID, TEXT).alias("document"), TEXT, "is_good")
    return _fit_crf(texts, _labels_from_documents, RUN_LINES, max_lines)


def train_on_annotated_lines(
    annotated: DataFrame, max_lines: int = 32_000
) -> crf.LinearChainCRF:
    """Fit the CRF on at most `max_lines` individually labelled lines, sampled by hash.

    `annotated` has `text` and `content_lines` columns, e.g. manually corrected output of `score_quality`.
    Line order is preserved, so the transitions reflect real pages. Rows without exactly one label per line
    are ignored, and duplicate rows count once. Returns `PRIOR_MODEL` if there is no training data.
    """
    labels = F.col("content_lines")
    is_fully_labelled = (
        F.size(labels) == F.regexp_count(TEXT, F.lit("\n")) + 1
    ) & F.forall(labels, F.isnotnull)
    texts = (
        annotated.select(F.col(TEXT).cast("string"), labels)
        .where(is_fully_labelled)
        .distinct()
    )
    return _fit_crf(
        texts.withColumn("document", F.xxhash64(TEXT, labels)),
        _labels_from_annotations,
        CHAIN_LINES,
        max_lines,
    )


def _label_lines(texts: pa.Array, model: crf.LinearChainCRF) -> ColumnBatch:
    lines = measure_lines(texts)
    is_nonblank = lines.counts["n_words"] > 0
    emissions = (lines.features[is_nonblank] * model.weights).sum(axis=1).tolist()
    text_offsets = lengths_to_offsets(is_nonblank)[lines.offsets].tolist()
    transitions = model.transitions.tolist()
    is_content = np.zeros(len(is_nonblank), bool)
    is_content[is_nonblank] = list(
        chain.from_iterable(
            crf.viterbi(emissions[start:end], transitions)
            for start, end in zip(text_offsets, text_offsets[1:])
        )
    )
    counts = {
        name: sum_rows(values, lines.offsets) for name, values in lines.counts.items()
    }
    content_chars = sum_rows(lines.counts["word_chars"] * is_content, lines.offsets)
    return {
        **counts,
        "content_lines": to_list_array(is_content, lines.offsets),
        "content_share": content_chars / np.maximum(counts["word_chars"], 1),
    }


def score_quality(
    docs: DataFrame,
    model: crf.LinearChainCRF,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add base counts, CRF line labels and quality flags to every row, without a shuffle.

    `n_words`, `word_chars` and `n_symbols` count words, their code points and matches of `SYMBOL_PATTERN`.
    `n_dup_lines` counts lines that duplicate an earlier one, and `n_repeat_words` counts words in 8-grams that
    occur more than once in the text. `base_failed` is true below 20 words or above 30% repeated words.

    `content_lines` flags the lines labelled as content, and `content_share` is the fraction of `word_chars`
    in those lines. `kept` requires at least `min_content_share` and no base failure. A null or blank text has
    all-zero metrics and is not kept. Ties between labellings resolve to boilerplate. Duplicate rows get the
    same result, and empty input yields empty output. Input columns with any of these names are overwritten.
    """
    schema = (
        "".join(f"{name} long, " for name in BASE_COUNTS)
        + "content_lines array<boolean>, content_share double"
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    quality_flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("content_share") >= min_content_share),
    }
    return expand_struct(
        docs, apply_text_udf(partial(_label_lines, model=model), schema)
    ).withColumns(quality_flags)


def content_text() -> Column:
    """Return the text with boilerplate and blank lines removed, for rows from `score_quality`."""
    return F.array_join(
        F.filter(F.split(TEXT, "\n"), lambda _, i: F.col("content_lines")[i]), "\n"
    )
