"""Tests for token files: lossless round trips, compression from context modeling, and corruption detection."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import row_multiset
from wattloom.llm import range_coder
from wattloom.llm.queries import tokenizer_path
from wattloom.llm.token_files import read_token_files, unpack_block, write_token_files
from wattloom.llm.tokenizing import (
    PLAIN_LETTERS,
    PLAIN_PUNCTUATION,
    TextEncoder,
    supports_word_caching,
)


@settings(deadline=None, max_examples=25)
@given(
    st.integers(0, 3000),
    st.sampled_from([1, 2, 300, range_coder.MAX_IDS]),
    st.floats(1.01, 6),
    st.integers(0, 99),
)
def test_range_coder_round_trip(count, vocab_size, skew, seed):
    ids = -np.random.default_rng(seed).zipf(skew, count) % vocab_size
    assert np.array_equal(
        range_coder.decode(range_coder.encode(ids, vocab_size), count, vocab_size), ids
    )


def test_each_context_order_improves_compression():
    def bits_per_id(ids) -> float:
        encoded = range_coder.encode(ids, 1000)
        assert np.array_equal(range_coder.decode(encoded, len(ids), 1000), ids)
        return 8 * len(encoded) / len(ids)

    rng = np.random.default_rng(0)
    fibonacci_ids = [0, 1]
    for _ in range(100_000):
        fibonacci_ids.append((fibonacci_ids[-1] + fibonacci_ids[-2]) % 125)
    assert bits_per_id(rng.integers(0, 16, 100_000)) < 4.4
    assert bits_per_id(np.tile(rng.permutation(1000), 100)) < 1
    assert bits_per_id(np.array(fibonacci_ids)) < 1


def test_range_coder_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="below 5"):
        range_coder.encode(np.array([5]), 5)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_text_encoder_matches_tokenizers_library(name, by_word):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    assert supports_word_caching(json.loads(tokenizer_json)) == by_word
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json, by_word)
    fragments = st.sampled_from(
        [" ", "\n", "\u00a0", "\u0301", "'s", "Σ", "İ", "<|endoftext|>", "7", "Ab"]
    )
    fragments |= st.text() | st.text(PLAIN_LETTERS) | st.text(PLAIN_PUNCTUATION)

    @settings(deadline=None)
    @example([" ".join(f"a{letter} {letter}{letter}." for letter in PLAIN_LETTERS)])
    @given(st.lists(st.none() | st.lists(fragments).map("".join), min_size=1))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_ids_match()


def test_edge_case_rows_round_trip_in_order(spark, corpus, tmp_path):
    rows = [(doc_id, prose(doc_id, doc_id)) for doc_id in range(80)] + EDGE_CASE_TEXTS
    tokenizer = Tokenizer.from_file(tokenizer_path())
    blocks_df = write_token_files(
        corpus(rows),
        tmp_path.as_uri(),
        tokenizer_path(),
        end_id=1,
        block_ids=1000,
        n_files=3,
    )
    assert blocks_df.count() > blocks_df.select("file").distinct().count() == 3
    actual = read_token_files(spark, tmp_path.as_uri()).orderBy("start").collect()
    expected = (
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text in rows
    )
    assert row_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == row_multiset(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual)]
    )[:-1].tolist()


def test_corruption_is_detected_and_isolated_to_one_block(spark, corpus, tmp_path):
    docs_df = corpus((doc_id, prose(doc_id, 50)) for doc_id in range(8))
    first_block, second_block = (
        write_token_files(docs_df, str(tmp_path), tokenizer_path(), 1, 10)
        .orderBy("file", "offset")
        .take(2)
    )
    data = bytearray((tmp_path / first_block.file).read_bytes())
    # Simulate corruption by flipping one bit in the first block.
    data[first_block.n_bytes // 2] ^= 1
    (tmp_path / first_block.file).write_bytes(data)
    with pytest.raises(
        Exception, match=f"damaged block at byte 0 of {first_block.file}"
    ):
        read_token_files(spark, str(tmp_path)).collect()
    assert unpack_block(bytes(data[second_block.offset :][: second_block.n_bytes]))[
        0
    ].to_pylist() == [1]


def test_empty_input_writes_no_token_files_and_existing_output_is_rejected(
    spark, corpus, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(corpus([]), str(tmp_path), tokenizer_path(), 1)
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.tokens")
    )
    with pytest.raises(FileExistsError):
        write_token_files(corpus([]), str(tmp_path), tokenizer_path(), 1)
