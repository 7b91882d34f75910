"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = word_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def jaccard_join(
    rows: list[tuple], width: int = 5, threshold: str = "0.75"
) -> list[tuple]:
    """Return (id, shingle count, component ID, link count, component size) for each (id, text) row."""
    shingle_sets, postings = [], defaultdict(list)
    for row, (_, text) in enumerate(rows):
        words = tokenize((text or "").translate(ASCII_LOWER))
        shingle_sets.append(
            set(word_ngrams(words, min(width, len(words)))) if words else set()
        )
        for shingle in shingle_sets[row]:
            postings[shingle].append(row)
    min_similarity = Fraction(threshold)
    neighbors = []
    for row, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other for shingle in shingles for other in postings[shingle] if other != row
        )
        neighbors.append(
            [
                other
                for other, n in overlaps.items()
                if n >= min_similarity * (len(shingles) + len(shingle_sets[other]) - n)
            ]
        )
    components: dict[int, set[int]] = {}
    for row in range(len(rows)):
        members, frontier = components.get(row, set()), {row}
        while frontier := frontier - members:
            members |= frontier
            frontier = {other for member in frontier for other in neighbors[member]}
        components.update(dict.fromkeys(members, members))
    return [
        (
            doc_id,
            len(shingle_sets[row]),
            min(
                (
                    rows[member][0]
                    for member in components[row]
                    if rows[member][0] is not None
                ),
                default=None,
            ),
            len(neighbors[row]),
            len(components[row]),
        )
        for row, (doc_id, _) in enumerate(rows)
    ]


def contamination(
    rows: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    """Match (id, text) rows against (id, text) benchmark items.

    Returns (id, word count, matched word count, matched item IDs, contaminated flag) for each row.
    """

    def split_words(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text):
            for ngram in word_ngrams(words, min(window, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start, ngram in enumerate(word_ngrams(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return result
