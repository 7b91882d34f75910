"""Detect benchmark contamination in training documents by winnowing, using only Spark SQL functions.

Based on Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting", 2003. The k-gram with
the minimum hash is selected from every `w` consecutive k-grams, so any shared run of `k + w - 1` words
contains a shared fingerprint. Each fingerprint match is then extended word by word, so hits are exact.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.documents import DOC_ID, ROW_KEY, TEXT, row_key, temp_column_name
from wattloom.operators.joins import join_lookup
from wattloom.sources.storage import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# A word is a run of anything but ASCII controls, spaces and punctuation. Java regexes match an explicit
# character list faster than ranges.
WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Texts are split into overlapping segments to avoid copying a long text once per fingerprint.
SEGMENT_WORDS = 512
MAX_WINDOW_WORDS = 64
# `pick` bit-packs a fingerprint, its k and its position, so a single minimum selects all three, leftmost on ties.
POSITION_BITS, K_BITS = 10, 6
# Maximum size, in 64-bit words, of the bitmap filter over the benchmark's fingerprints.
BITMAP_WORDS = 1 << 20


def _tokenize() -> Column:
    return F.regexp_extract_all(F.coalesce(TEXT, F.lit("")), F.lit(WORD_PATTERN), 0)


def _split_into_segments(df: DataFrame, window: int) -> DataFrame:
    """Explode `words` into segments, each with its `offset`. Every window is fully contained in one segment."""
    offsets = F.sequence(
        F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(SEGMENT_WORDS)
    )
    segments = F.transform(
        offsets,
        lambda offset: F.struct(
            offset.alias("offset"),
            F.slice("words", offset + 1, SEGMENT_WORDS + window - 1).alias("segment"),
        ),
    )
    return df.select("*", F.inline(segments)).drop("words")


def _select_fingerprint(guarantee: int) -> Column:
    """Select the minimum k-gram in the `guarantee` words from `at`, or null if the previous window selected it."""
    k = math.ceil(0.6 * guarantee)
    position = F.col("at")

    def pack_kgram(start: int) -> Column:
        kgram_hash = reduce(
            lambda a, b: a.bitwiseXOR(b),
            (F.shiftright(f"hash_{start + i}", i) for i in range(k)),
        )
        return F.shiftleft(kgram_hash, POSITION_BITS + K_BITS).bitwiseOR(
            position + (k << POSITION_BITS | start)
        )

    outgoing, *overlap, incoming = map(pack_kgram, range(guarantee - k + 2))
    current_min, previous_min = (
        reduce(F.least, [*overlap, edge]) for edge in (incoming, outgoing)
    )
    return F.when(
        (current_min != previous_min) | (position == 0),
        F.when(position + guarantee <= F.size("hashes"), current_min),
    )


def _winnow(segments: DataFrame, guarantees: Sequence[int]) -> DataFrame:
    """Return one row per segment position (`at`) and guarantee threshold (`tier`), most with a null `fingerprint`.

    Any run of words as long as a guarantee threshold contains a fingerprint, regardless of its context. Words
    are hashed once, and the rest is arithmetic in generated code. An empty segment still produces a row.
    """
    position = F.col("at")
    positions = F.sequence(
        F.lit(0), F.greatest(F.size("hashes") - min(guarantees), F.lit(0))
    )
    hash_cols = {
        f"hash_{i}": F.coalesce(F.get("hashes", position + (i - 1)), F.lit(0))
        for i in range(max(guarantees) + 1)
    }
    return (
        segments.withColumn(
            "hashes", F.transform("segment", lambda word: F.xxhash64(F.lower(word)))
        )
        .withColumn("at", F.explode(positions))
        .withColumns(hash_cols)
        .withColumn("picks", F.array(*map(_select_fingerprint, guarantees)))
        # With a non-outer explode, Spark would infer a filter that evaluates `picks` a second time.
        .select(
            *segments.columns,
            position,
            F.posexplode_outer("picks").alias("tier", "pick"),
        )
        .withColumn("fingerprint", F.shiftrightunsigned("pick", POSITION_BITS + K_BITS))
    )


def _with_context(fingerprints: DataFrame, window: int) -> DataFrame:
    """Replace the segment with the context words that a window containing the k-gram can cover, nearest first."""
    kgram_start = F.col("pick").bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
    k = F.shiftright("pick", POSITION_BITS).bitwiseAND((1 << K_BITS) - 1).cast("int")
    context_start = F.greatest(kgram_start - (window - k), F.lit(1))

    def lowercase_ascii(words: Column) -> Column:
        return F.transform(
            words,
            lambda word: F.translate(
                word, string.ascii_uppercase, string.ascii_lowercase
            ),
        )

    context = {
        "position": F.col("offset") + kgram_start - 1,
        "before": lowercase_ascii(
            F.reverse(F.slice("segment", context_start, kgram_start - context_start))
        ),
        "onward": lowercase_ascii(F.slice("segment", kgram_start, window)),
    }
    return fingerprints.withColumns(context).drop(
        "segment", "offset", "at", "tier", "pick"
    )


def _build_benchmark_index(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """Return the benchmark's fingerprint index and the guarantee thresholds it uses.

    An item's threshold is `window`, or a power of two if the item is shorter than that.
    """
    items = benchmark.select("item_id", _tokenize().alias("words"))
    items = items.withColumn("needed", F.least(F.size("words"), F.lit(window)))
    thresholds = [
        window,
        *(1 << power for power in reversed(range(window.bit_length()))),
    ]
    items = items.withColumn(
        "guarantee", F.coalesce(*(F.when(F.col("needed") >= n, n) for n in thresholds))
    )
    guarantees = sorted(items.agg(F.collect_set("guarantee")).first()[0]) or [window]
    is_item_tier = F.lit(guarantees)[F.col("tier")] == F.col("guarantee")
    index = _with_context(
        _winnow(_split_into_segments(items, window), guarantees)
        .dropna(subset="pick")
        .where(is_item_tier),
        window,
    )
    index = index.drop("position").withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    return materialize(index.distinct(), "benchmark-index"), guarantees


def _scan(
    docs: DataFrame, index: DataFrame, guarantees: Sequence[int], window: int
) -> DataFrame:
    """Scan the texts once, returning one `is_first` row per document and the fingerprints that may be in the index.

    Candidates are prefiltered with a broadcast bitmap, so no other fingerprint is shuffled, whatever the
    benchmark's size.
    """
    slot = F.shiftright("fingerprint", 6).bitwiseAND(BITMAP_WORDS - 1)
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.col("fingerprint").bitwiseAND(63).cast("int"),
    )
    bitmap = index.groupBy(slot.alias("slot")).agg(F.bit_or(bit_mask).alias("bits"))
    tokenized = docs.select(
        DOC_ID, row_key().alias(ROW_KEY), _tokenize().alias("words")
    )
    candidates = (
        _winnow(
            _split_into_segments(
                tokenized.withColumn("n_words", F.size("words").cast("long")), window
            ),
            guarantees,
        )
        .join(
            F.broadcast(bitmap),
            (slot == F.col("slot")) & (F.col("bits").bitwiseAND(bit_mask) != 0),
            "left",
        )
        .withColumn("is_first", F.greatest("offset", "at", "tier") == 0)
        .where(F.col("is_first") | F.col("bits").isNotNull())
        .withColumn("pick", F.when(F.col("bits").isNotNull(), F.col("pick")))
    )
    return materialize(
        _with_context(candidates.drop("slot", "bits"), window), "fingerprints"
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = F.zip_with(
        left_col, right_col, lambda x, y: F.coalesce(x == y, F.lit(False))
    )
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return all document rows, and the sorted `hit_words` positions and `item_ids` of those with a hit."""
    if not 1 <= window <= MAX_WINDOW_WORDS:
        raise ValueError(f"a window must have between 1 and {MAX_WINDOW_WORDS} words")
    index, guarantees = _build_benchmark_index(benchmark, window)
    scanned = _scan(docs, index, guarantees, window)
    matches = join_lookup(
        scanned.dropna(subset="position"), index, "fingerprint", spread_by=[ROW_KEY]
    )
    start = F.col("position") - _common_prefix_length("before", "item_before")
    end = F.col("position") + _common_prefix_length("onward", "item_onward")
    positions = F.array_distinct(F.flatten(F.collect_set(F.sequence(start, end - 1))))
    hits = (
        matches.where(end - start >= F.col("needed"))
        .groupBy(ROW_KEY, "n_words")
        .agg(
            F.sort_array(positions).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return scanned.where("is_first").select(DOC_ID, ROW_KEY, "n_words"), hits


def _is_contaminated(min_hit_percent: float) -> Column:
    n_hit = F.size("hit_words").cast("long")
    return (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))


def _positions_to_spans(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` for each row of `docs`.

    `benchmark` must have `item_id` and `text`. Matching is case-insensitive for A-Z only. A window is
    `window` consecutive words of an item, or the whole item if it is shorter. A document word is a hit if
    it falls within any occurrence of a window. `spans` are the runs of hits, zero-based and end-exclusive.
    A document is contaminated if it has at least one hit and at least `min_hit_percent` of its words are hits.

    Null and blank texts have no words, so they never match. An item with a null id can match but is
    omitted from `item_ids`, and duplicate ids are listed once. Duplicate documents get identical results.
    An empty benchmark produces no hits. Other columns are ignored.
    """
    df, hits = _find_hits(docs, benchmark, window)
    df = df.join(hits.drop("n_words"), ROW_KEY, "left")
    return df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")}
    ).select(
        DOC_ID,
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        _positions_to_spans(F.col("hit_words")).alias("spans"),
        "item_ids",
        _is_contaminated(min_hit_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated and return the rest unchanged.

    The contaminated keys are materialized first so that Spark knows their size and, if they are small
    enough, broadcasts them instead of shuffling the texts.
    """
    key_col = temp_column_name()
    contaminated = _find_hits(docs, benchmark, window)[1].where(
        _is_contaminated(min_hit_percent)
    )
    contaminated_keys = materialize(
        contaminated.select(F.col(ROW_KEY).alias(key_col)), "contaminated"
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )
