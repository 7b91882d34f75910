"""Tests for the built-in corpus queries and the corpus pipeline, run on the sample tables."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_document
from tests.support import row_multiset, get_file_mtimes
from wattloom.llm import queries
from wattloom.llm.quality import score_quality, train_line_model
from wattloom.sources.storage import materialize

EMAIL = re.compile(r"[\w.]+@[\w.]+\w")


def read_rows(folder: str, name: str) -> list[tuple]:
    return [
        tuple(row.values()) for row in pq.read_table(f"{folder}/{name}").to_pylist()
    ]


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[tuple]:
    return sorted(read_rows(sample_dir, "documents.parquet"))


@pytest.fixture(scope="module")
def texts(docs) -> list[tuple]:
    return [row[:2] for row in docs]


@pytest.fixture(scope="module")
def items(sample_dir) -> list[tuple]:
    return read_rows(sample_dir, "benchmark.parquet")


def test_license_scan_flags_exactly_the_documents_with_a_notice(
    spark, sample_dir, texts
):
    licensed_df = (
        queries.license_scan(spark, sample_dir)
        .dropna(subset="license")
        .select("doc_id")
    )
    assert row_multiset(licensed_df) == row_multiset(
        (doc_id,)
        for doc_id, text in texts
        if re.search("License|rights reserved", text)
    )


def test_quality_predictions_match_labels(spark, sample_dir, texts):
    scores_by_id = {
        row.doc_id: row for row in queries.line_quality(spark, sample_dir).collect()
    }
    assert {doc_id: row[1:6] for doc_id, row in scores_by_id.items()} == {
        doc_id: brute_force.base_counts(text) for doc_id, text in texts
    }
    labels = read_rows(sample_dir, "labels.parquet")
    assert (
        np.mean(
            [
                scores_by_id[doc_id].kept == label
                for doc_id, label, _ in labels
                if not scores_by_id[doc_id].base_failed
            ]
        )
        > 0.98
    )


def test_quality_predictions_match_held_out_labels(spark, sample_dir):
    docs, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, train_line_model(docs, labels_df.where("doc_id % 2 = 0"))
    ).where("NOT base_failed")
    predictions = (
        scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .select("quality", "kept")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for quality, predicted in predictions
                    if quality == label
                ]
            )
            > 0.95
        )


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    assert row_multiset(queries.near_duplicates(spark, sample_dir)) == row_multiset(
        brute_force.jaccard_join(texts)
    )


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir, docs):
    predicted = {
        row.doc_id: row.lang_pred
        for row in queries.language_id(spark, sample_dir).collect()
        if row.held_out
    }
    held_out = {
        doc_id: lang
        for doc_id, _, lang, *_ in docs
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert predicted.keys() == held_out.keys()
    assert (
        np.mean([predicted[doc_id] == lang for doc_id, lang in held_out.items()]) > 0.98
    )


def test_shard_and_warc_round_trips_preserve_all_rows(spark, sample_dir, texts):
    sizes_df = queries.hash_shards(spark, sample_dir).select("doc_id", "n_bytes")
    assert row_multiset(sizes_df) == row_multiset(
        (doc_id, len(text.encode()) + 8) for doc_id, text in texts
    )
    records_df = queries.warc_round_trip(spark, sample_dir).select(
        "page_id", "payload_bytes"
    )
    assert row_multiset(records_df) == row_multiset(
        (page_id, len(html.encode()))
        for page_id, _, html in read_rows(sample_dir, "pages.parquet")
    )


def test_token_checksums_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    expected = []
    start = 0
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert row_multiset(queries.token_round_trip(spark, sample_dir)) == row_multiset(
        expected
    )
    assert (
        queries.packed_sequences(spark, sample_dir).groupBy().sum("n_tokens").first()[0]
        == start
    )


def test_pii_surrogates_replace_all_emails_and_preserve_texts_without_digits(
    spark, sample_dir, texts
):
    pseudonymized = dict(
        queries.pii_surrogates(spark, sample_dir).select("doc_id", "text").collect()
    )
    before, after = (
        Counter(EMAIL.findall("\n".join(texts_by_id.values())))
        for texts_by_id in (dict(texts), pseudonymized)
    )
    assert (
        before
        and not before & after
        and sorted(before.values()) == sorted(after.values())
    )
    assert all(
        pseudonymized[doc_id] == text
        for doc_id, text in texts
        if not re.search(r"\d", text)
    )


def test_contamination_matches_brute_force(spark, sample_dir, texts, items):
    expected = (
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, ids, is_contaminated in brute_force.contamination(
            texts, items
        )
    )
    assert row_multiset(
        queries.benchmark_contamination(spark, sample_dir)
    ) == row_multiset(expected)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, docs, items, tmp_path
):
    packed_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    identified, deduplicated, decontaminated, pseudonymized = (
        read_rows(tmp_path, name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert set(identified) <= set(docs) and len(identified) > 0.99 * len(docs)
    canonical_ids = {
        row[2] for row in brute_force.jaccard_join([row[:2] for row in identified])
    }
    assert row_multiset(deduplicated) == row_multiset(
        row for row in identified if row[0] in canonical_ids
    )
    contamination_results = brute_force.contamination(
        [row[:2] for row in deduplicated], items
    )
    assert row_multiset(decontaminated) == row_multiset(
        row
        for row, result in zip(deduplicated, contamination_results)
        if not result[-1]
    )
    assert (
        len(identified) > len(deduplicated) > len(decontaminated) == len(pseudonymized)
    )
    assert all(
        len(text) == n_chars and "example.com" not in text
        for _, text, *_, n_chars in pseudonymized
    )
    assert {row.doc_id for row in packed_df.collect()} == {
        row[0] for row in decontaminated
    }

    mtimes = get_file_mtimes(tmp_path)
    assert (
        row_multiset(corpus_pipeline.run(spark, sample_dir, str(tmp_path)))
        == row_multiset(packed_df)
        and get_file_mtimes(tmp_path) == mtimes
    )
    other_session = spark.newSession()
    other_session.conf.set(queries.SURROGATE_KEY_SETTING, "made up for the test")
    with pytest.raises(ValueError, match="other surrogates"):
        corpus_pipeline.run(other_session, sample_dir, str(tmp_path))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [(EDGE_CASE_TEXTS, {None, -5, -7, -8, -9, -(2**63)}), ([], set())],
    ids=["odd", "empty"],
)
def test_stages_handle_edge_case_and_empty_tables(corpus, sample_dir, rows, expected):
    labels = cycle([(None, None), ("ka", "web")])
    docs = corpus(
        [make_document(*row, *next(labels)) for row in rows], DOCUMENTS_SCHEMA
    )
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(docs.sparkSession, docs, sample_dir), name)
    assert {row.doc_id for row in docs.collect()} == expected
