"""Splitting a batch of texts into words inside a task.

Words are dictionary-encoded at once, so that whatever follows is done once per distinct word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wattloom.llm.arrays import lengths_to_offsets, take_rows

# 2^64 divided by the golden ratio, the usual multiplier for mixing hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of text `i` are `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        distinct = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.ids]

    def rewritten(self, vocabulary: pa.Array) -> "Words":
        """The words that result if each is replaced by its entry here, which may hold any number of words."""
        parts = split_words(vocabulary)
        positions, offsets = take_rows(parts.offsets, self.ids)
        return Words(parts.vocabulary, parts.ids[positions], offsets[self.offsets])


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space. A null text has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    words = pieces.flatten()
    offsets = lengths_to_offsets(pieces.value_lengths().to_numpy())
    filled = pc.binary_length(words).to_numpy() > 0
    if not filled.all():
        words = words.filter(filled)
        offsets = lengths_to_offsets(filled)[offsets]
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every `width` consecutive words within one text, and the position of each window's first."""
    count = max(len(hashes) - width + 1, 0)
    windows = np.zeros(count, np.uint64)
    for shift in range(width):
        windows ^= windows >> np.uint64(32)
        windows += hashes[shift : shift + count]
        windows *= HASH_MULTIPLIER
    inside = np.ones(count, bool)
    crossing = (offsets[1:, None] - np.arange(1, width)).ravel()
    inside[crossing[(crossing >= 0) & (crossing < count)]] = False
    return windows[inside], np.flatnonzero(inside)
