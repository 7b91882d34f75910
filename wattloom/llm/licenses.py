"""License detection using the Dice coefficient over word bigrams.

A passage with bigram set `P` matches a template with bigram set `T` if `2|P & T| / (|P| + |T|)` is at least
the threshold `t`. This requires `|P & T| >= |T| t / (2 - t)`, which prunes nearly all templates for a text
up front, and `|P| <= |T| (2 - t) / t`, which bounds the size of candidate passages.
"""

from collections import OrderedDict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    lengths_to_row_indices,
    sorted_unique,
    take_rows,
)
from wattloom.llm.documents import ColumnBatch, apply_text_udf, expand_struct
from wattloom.llm.license_templates import (
    CATEGORIES,
    LicenseTemplate,
    default_templates,
)
from wattloom.llm.words import Words, split_words

MIN_DICE = 0.9
# Floating-point tolerance for comparing bounds and coefficients.
EPSILON = 1e-9
MATCHES_SCHEMA = "license_matches array<struct<license: string, category: string, dice: double, start: long, end: long>>"


class PassageMatch(NamedTuple):
    """A match of words `start` to `end` against one template. `merit` is shared minus unshared bigram count."""

    merit: int
    dice: float
    template: int
    start: int
    end: int


def normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase runs of letters or digits, mapping "licence" to "license" and "v2.0" or "version 2" to "2"."""
    words = split_words(texts)
    lowercased = pc.replace_substring(
        pc.utf8_lower(words.vocabulary), "licenc", "licens"
    )
    has_non_letters = pc.invert(pc.utf8_is_alpha(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(has_non_letters), r"v?(\d+)(?:\.0\b)?|[^\pL\d]+", r" \1 "
    )
    words = words.rewritten(pc.replace_with_mask(lowercased, has_non_letters, cleaned))
    keep_mask = ~np.asarray(pc.is_in(words.vocabulary, pa.array(["v", "version"])))[
        words.ids
    ]
    return (
        words
        if keep_mask.all()
        else Words(
            words.vocabulary,
            words.ids[keep_mask],
            lengths_to_offsets(keep_mask)[words.offsets],
        )
    )


def _iter_candidate_windows(
    bigrams: np.ndarray, shared_mask: np.ndarray, min_shared: int, max_distinct: int
) -> Iterator[np.ndarray]:
    """Yield the first-occurrence positions of up to `max_distinct` distinct bigrams, starting at each shared bigram.

    Windows with fewer than `min_shared` shared bigrams are skipped. The bounds apply to distinct bigrams, so
    repetition can make a passage arbitrarily long. Scanning backwards while tracking the next occurrence of
    each bigram keeps the cost linear in the text length.
    """
    first, last = np.flatnonzero(shared_mask)[[0, -1]].tolist()
    is_shared, n_shared = shared_mask.tolist(), 0
    next_positions: OrderedDict[int, int] = OrderedDict()
    for position, bigram in zip(
        range(last, -1, -1), bigrams[first : last + 1][::-1].tolist()
    ):
        if next_positions.pop(bigram, None) is None:
            n_shared += is_shared[position]
        next_positions[bigram] = position
        if len(next_positions) > max_distinct:
            n_shared -= is_shared[next_positions.popitem(last=False)[1]]
        if is_shared[position] and n_shared >= min_shared:
            yield np.fromiter(
                reversed(next_positions.values()), np.int64, len(next_positions)
            )


class TemplateIndex:
    """The bigram set of each template, with an inverted index from bigram to templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float) -> None:
        words = normalized_words(
            pa.array([template.text for template in templates], pa.string())
        )
        self._labels = [template[:2] for template in templates]
        self._vocabulary = words.vocabulary
        self._min_dice = min_dice - EPSILON
        codes = self._bigram_codes(words)
        pairs = np.unique(
            np.column_stack([codes, lengths_to_row_indices(words.lengths)])[codes >= 0],
            axis=0,
        )
        self._bigrams, posting_lengths = np.unique(pairs[:, 0], return_counts=True)
        self._holders = pairs[:, 1]
        self._holder_offsets = lengths_to_offsets(posting_lengths)
        sizes = np.bincount(self._holders, minlength=len(templates))
        self._sets = pairs[np.argsort(self._holders, stable=True), 0]
        self._set_offsets = lengths_to_offsets(sizes)
        self._least = np.maximum(
            np.ceil(sizes * min_dice / (2 - min_dice) - EPSILON), 1
        ).astype(np.int64)
        self._most = np.floor(sizes * (2 - min_dice) / min_dice + EPSILON).astype(
            np.int64
        )

    def _bigram_codes(self, words: Words) -> np.ndarray:
        """Encode the bigram starting at each word as an integer, or -1 unless both words are in the template vocabulary."""
        word_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[words.ids]
        )
        next_ids = np.roll(word_ids, -1)
        next_ids[words.offsets[1:][words.lengths > 0] - 1] = -1
        return np.where(
            (word_ids | next_ids) >= 0, word_ids * len(self._vocabulary) + next_ids, -1
        )

    def _candidates(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the (text, template) index pairs that share enough bigrams to be a possible match."""
        positions = np.flatnonzero(codes >= 0)
        found, bigram_ids = lookup_sorted(self._bigrams, codes[positions])
        text_ids = np.searchsorted(offsets, positions[found], "right") - 1
        text_ids, bigram_ids = np.divmod(
            sorted_unique(text_ids * len(self._bigrams) + bigram_ids),
            len(self._bigrams),
        )
        entries, entry_offsets = take_rows(self._holder_offsets, bigram_ids)
        pair_keys = (
            np.repeat(text_ids, np.diff(entry_offsets)) * len(self._labels)
            + self._holders[entries]
        )
        pair_keys, n_shared = np.unique(pair_keys, return_counts=True)
        text_ids, template_ids = np.divmod(pair_keys, len(self._labels))
        is_candidate = n_shared >= self._least[template_ids]
        return zip(text_ids[is_candidate].tolist(), template_ids[is_candidate].tolist())

    def _passages(
        self, codes: np.ndarray, word_ids: np.ndarray, template_id: int
    ) -> Iterator[PassageMatch]:
        """Yield the best passage starting at each of the template's bigrams in one text, if it meets the threshold."""
        template_bigrams = self._sets[
            self._set_offsets[template_id] : self._set_offsets[template_id + 1]
        ]
        shared_mask = np.zeros(len(codes), bool)
        shared_mask[codes >= 0] = lookup_sorted(template_bigrams, codes[codes >= 0])[0]
        text_bigrams = word_ids[:-1].astype(np.int64) << 32 | word_ids[1:]
        for positions in _iter_candidate_windows(
            text_bigrams,
            shared_mask,
            int(self._least[template_id]),
            int(self._most[template_id]),
        ):
            n_shared = np.cumsum(shared_mask[positions])
            sizes = np.arange(1, len(positions) + 1) + len(template_bigrams)
            best = int(np.argmax(n_shared / sizes))
            if (dice := 2 * n_shared[best] / sizes[best]) >= self._min_dice:
                yield PassageMatch(
                    3 * n_shared[best] - sizes[best],
                    dice,
                    template_id,
                    positions[0],
                    positions[best] + 2,
                )

    def _best(self, passages: list[PassageMatch]) -> list[tuple]:
        """Greedily select non-overlapping passages in descending order of `merit`."""
        covered = np.zeros(max(passage.end for passage in passages), bool)
        matches = []
        for passage in sorted(
            passages, key=lambda p: (-p.merit, -p.dice, p.start, p.template)
        ):
            if not covered[passage.start : passage.end].any():
                covered[passage.start : passage.end] = True
                matches.append(
                    (
                        *self._labels[passage.template],
                        passage.dice,
                        passage.start,
                        passage.end,
                    )
                )
        return matches

    def scan(self, texts: pa.Array) -> ColumnBatch:
        """Return the license matches for each text."""
        words = normalized_words(texts)
        codes = self._bigram_codes(words)
        passages: list[list[PassageMatch]] = [[] for _ in range(len(texts))]
        for text_id, template_id in self._candidates(codes, words.offsets):
            text_slice = slice(words.offsets[text_id], words.offsets[text_id + 1])
            passages[text_id] += self._passages(
                codes[text_slice], words.ids[text_slice], template_id
            )
        return {
            "license_matches": [
                text_passages and self._best(text_passages)
                for text_passages in passages
            ]
        }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add columns describing the licenses detected in each row's full text, without a shuffle.

    `license_matches` lists the matching passages, best first, each with its `license`, `category`, `dice`,
    and `start` and `end` offsets in normalized words. A passage is any word span within the size bound, so
    a notice can match inside a paragraph and a license can span lines and comment markers. `license` and
    `license_dice` come from the best match, and `license_category` is the most restrictive matched category.

    Ties are broken by passage position and then by template order. A null, blank or unlicensed text has no
    matches and nulls in the other three columns. Duplicate rows get the same result, and empty input gives
    empty output. Existing columns with these four names are overwritten. Templates with fewer than two
    words never match.
    """
    templates = default_templates() if templates is None else templates
    if not 0 < min_dice <= 1 or not all(
        template.category in CATEGORIES for template in templates
    ):
        raise ValueError(
            f"min_dice must be above 0 and at most 1, and categories among {', '.join(CATEGORIES)}"
        )
    matches = F.col("license_matches")
    categories = F.array_intersect(F.lit(list(CATEGORIES)), matches["category"])
    return expand_struct(
        docs, apply_text_udf(TemplateIndex(templates, min_dice).scan, MATCHES_SCHEMA)
    ).withColumns(
        {
            "license": F.get(matches, 0)["license"],
            "license_dice": F.get(matches, 0)["dice"],
            "license_category": F.try_element_at(categories, F.lit(-1)),
        }
    )
