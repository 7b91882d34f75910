"""Tokenize text inside Spark tasks using the `tokenizers` library."""

import json
import os
import re
import string
from array import array
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from wattloom.llm.arrays import lengths_to_offsets, take_rows, to_list_array
from wattloom.llm.documents import apply_text_udf
from wattloom.llm.words import split_words

# Maximum words cached per worker, about 70 MB. There is no eviction, since frequent words tend to appear first.
WORD_CACHE_SIZE = 300_000
MAX_CACHED_WORD_LENGTH = 64
# Encoding uses about twenty times the text size in memory, so its batches are smaller than those of other steps.
ENCODE_BATCH_BYTES = 1 << 20
# Normalization and pre-tokenization steps of word-level BPE tokenizers. None of them looks across whitespace.
PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The steps above map each of these characters independently and keep a run of either kind as one piece.
PLAIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x530)) if letter.lower().isalpha()
)
PLAIN_PUNCTUATION = re.sub("['<]", "", string.punctuation)
PLAIN_WORD_PATTERN = re.compile(
    f"([{PLAIN_LETTERS}]*+)([{re.escape(PLAIN_PUNCTUATION)}]*+)"
)


def supports_word_caching(config: dict) -> bool:
    """Return whether the tokenizer is known to encode each word independently, so ids can be cached per word."""
    steps = [
        *(config["normalizer"] or {}).get("normalizers", []),
        *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    added_tokens = (token["content"] for token in config["added_tokens"])
    return steps == WORD_LEVEL_STEPS and all(
        re.fullmatch(r"<\S*", content) for content in added_tokens
    )


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, tokenizer_json: str, use_word_cache: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = use_word_cache
        self._remembered: dict[str, bytes] = {}
        self._tokenize_piece = self._tokenizer.model.tokenize
        self._spellings = {
            ord(char): self._as_piece(char)
            for char in PLAIN_LETTERS + PLAIN_PUNCTUATION
            if use_word_cache
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. A null text produces no ids."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.int32
            )
            return ids, lengths_to_offsets([len(encoding) for encoding in encodings])
        words = split_words(texts)
        packed_ids = self._look_up(
            words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        positions, offsets = take_rows(
            lengths_to_offsets(np.fromiter(map(len, packed_ids), np.int64) // 4),
            words.ids,
        )
        return (
            np.frombuffer(b"".join(packed_ids), np.int32)[positions],
            offsets[words.offsets],
        )

    def _look_up(self, words: Sequence[str]) -> list[bytes]:
        return [
            ids or self._encode_word(word)
            for word, ids in zip(words, map(self._remembered.get, words))
        ]

    def _encode_word(self, word: str) -> bytes:
        """Encode and cache a word. Plain words go directly to the model, in a third of the full pipeline's time."""
        if not (plain_match := PLAIN_WORD_PATTERN.fullmatch(word)):
            ids = array(
                "i", self._tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()
        elif plain_match[1] and plain_match[2]:
            ids = b"".join(self._look_up(plain_match.groups()))
        else:
            piece = word.lower() if word.isascii() else word.translate(self._spellings)
            ids = array(
                "i", [token.id for token in self._tokenize_piece(piece)]
            ).tobytes()
        if (
            len(self._remembered) < WORD_CACHE_SIZE
            and len(word) <= MAX_CACHED_WORD_LENGTH
        ):
            self._remembered[word] = ids
        return ids

    def _as_piece(self, char: str) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(char)
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer's JSON file (a few megabytes) on the driver and broadcast it to the executors."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(
        {
            "arguments": (
                tokenizer_json,
                supports_word_caching(json.loads(tokenizer_json)),
            )
        }
    )


def get_cached_encoder(tokenizer_broadcast: Broadcast) -> TextEncoder:
    """Return this worker's encoder. It is cached in the broadcast value, which persists across tasks."""
    if "encoder" not in tokenizer_broadcast.value:
        tokenizer_broadcast.value["encoder"] = TextEncoder(
            *tokenizer_broadcast.value["arguments"]
        )
    return tokenizer_broadcast.value["encoder"]


def token_count(spark: SparkSession, tokenizer_path: str) -> Column:
    """Return a column with the number of tokens in `text`, or 0 if it is null."""
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)
    return apply_text_udf(
        lambda texts: {
            "n": np.diff(get_cached_encoder(tokenizer_broadcast).encode(texts)[1])
        },
        "n long",
        ENCODE_BATCH_BYTES,
    )["n"]


def token_ids(spark: SparkSession, tokenizer_path: str) -> Column:
    """Return a column with the token ids of `text`, or an empty array if it is null."""
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)
    return apply_text_udf(
        lambda texts: {
            "ids": to_list_array(*get_cached_encoder(tokenizer_broadcast).encode(texts))
        },
        "ids array<int>",
        ENCODE_BATCH_BYTES,
    )["ids"]
