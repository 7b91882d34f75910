"""Small synthetic corpora for tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS_SCHEMA = "doc_id long, text string"
# Syllables for three synthetic test languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti mo no",
    "lé": "lé rè ço vu eau ier pa",
    "жи": "жи ра бо ше ня ду",
}
# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row_key row row_id names words found edits kind value score lang_pred license n_words kept shard hash n_bytes "
    "n_tokens cluster count content payload original size tokens root position"
).split()


def prose(seed: int, n_words: int, lang: str = "ka") -> str:
    """Generate text in a synthetic language, one sentence per line. Deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        f"{' '.join(words[start : start + 12]).capitalize()}."
        for start in range(0, n_words, 12)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "ka",
    source: str | None = "web",
) -> tuple:
    """Build a row matching `DOCUMENTS_SCHEMA`."""
    return doc_id, text, lang, source, None if text is None else len(text)


# Covers null, blank and very long texts, duplicate rows, duplicate IDs and unusual characters.
EDGE_CASE_TEXTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (None, prose(-4, 30)),
    (None, None),
    (-5, prose(-5, 40)),
    (-5, prose(-5, 40)),
    (-5, prose(-6, 25)),
    (-7, prose(-7, 30_000)),
    (-8, "x" * 100_000),
    (
        -9,
        "İstanbul ΟΔΟΣ e\u0301 \u0301 a\u00a0b\x1fc\x00d 😀 漢字 it's <|endoftext|> 12,5\r\n\r\n",
    ),
    (-(2**63), "one"),
    (2**63 - 1, "ONE"),
]
