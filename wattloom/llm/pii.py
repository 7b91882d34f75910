"""Pseudonymize PII with realistic surrogate values, using only Spark SQL functions.

An entity maps to the same surrogate across all mentions and formats, so that texts stay coherent. Surrogates
are unique per entity and never collide with a real entity value in the corpus.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.documents import TEXT, temp_column_name
from wattloom.llm.pii_entities import (
    casefold_name,
    has_structured_entity,
    has_valid_check_digits,
    classify_mention,
    mention_pattern,
    extract_names,
    normalize_mention,
)
from wattloom.llm.pii_surrogates import (
    generate_surrogate,
    interleave,
    match_mention_format,
    with_check_digits,
)
from wattloom.operators.joins import join_large_lookup, union_by_name
from wattloom.sources.storage import materialize

ATTEMPTS_PER_PASS = 4
MAX_ATTEMPTS = 128


def _entity_key() -> Column:
    return F.concat("kind", F.lit(":"), "value")


def _generate_candidates(
    entities: DataFrame, key: str, first_attempt: int
) -> DataFrame:
    """Generate the next candidate surrogates per entity, determined only by the key, entity and attempt number."""
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())
    inner_hash = F.sha2(
        F.concat_ws(":", key_digest, F.col("attempt").cast("string"), _entity_key()),
        256,
    )
    attempts = F.sequence(
        F.lit(first_attempt), F.lit(first_attempt + ATTEMPTS_PER_PASS - 1)
    )
    return (
        entities.select("kind", "value", F.explode(attempts).alias("attempt"))
        .withColumn("seed", F.sha2(F.concat(key_digest, inner_hash), 256))
        .withColumn(
            "surrogate",
            generate_surrogate(*map(F.col, ("value", "kind", "attempt", "seed"))),
        )
        .withColumn("surrogate", with_check_digits(F.col("surrogate"), F.col("kind")))
        .drop("seed")
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (`kind`, `value`) a unique `surrogate` that does not collide with any real value.

    Each pass generates a few candidates per unassigned entity. Collisions on an unused candidate are resolved
    by lowest attempt number, then by entity sort order. Only entities left unassigned are retried in the next pass.
    """
    pending = materialize(entities.select("kind", "value").distinct(), "entities")
    reserved = pending.select(F.col("value").alias("surrogate"))
    assigned_dfs = []
    for first_attempt in range(0, MAX_ATTEMPTS, ATTEMPTS_PER_PASS):
        candidates = union_by_name(
            [
                _generate_candidates(pending, key, first_attempt),
                reserved.withColumn("attempt", F.lit(-1)),
            ]
        )
        winners = candidates.groupBy("surrogate").agg(
            F.min(F.struct("attempt", "kind", "value")).alias("winner")
        )
        accepted = winners.select("surrogate", "winner.*").where(F.col("attempt") >= 0)
        first_surrogate = F.min_by("surrogate", "attempt").alias("surrogate")
        assignments = materialize(
            union_by_name([accepted, pending])
            .groupBy("kind", "value")
            .agg(first_surrogate),
            "surrogates",
        )
        assigned_dfs.append(assignments.dropna())
        pending = assignments.where(F.col("surrogate").isNull()).drop("surrogate")
        if pending.isEmpty():
            return union_by_name(assigned_dfs)
        reserved = reserved.union(assigned_dfs[-1].select("surrogate"))
    raise RuntimeError(
        f"the corpus leaves no free surrogate for some entities of kind {pending.first().kind}"
    )


def _scan(docs: DataFrame) -> DataFrame:
    """Return each input `row` with a `row_id` and its extracted `names`, which is null if no PII is detected."""
    text, names = F.col("row")[TEXT], F.col("names")
    rows = docs.select(
        F.struct("*").alias("row"), extract_names(F.col(TEXT)).alias("names")
    )
    may_contain_pii = (F.size(names) > 0) | has_structured_entity(text)
    return rows.withColumns(
        {
            "names": F.when(may_contain_pii, names),
            "row_id": F.monotonically_increasing_id(),
        }
    )


def _extract_mentions(flagged_rows: DataFrame) -> DataFrame:
    """Return each `mention` with its `row_id`, `position`, `kind` and `value` (null for invalid check digits)."""
    names = F.col("names")
    mention = F.col("mention")
    kind = F.col("kind")

    def with_known_kind(match: Column, secret: Column) -> Column:
        name_index = (
            F.array_position(names["word"], casefold_name(match)).cast("int") - 1
        )
        known_kind = F.when(secret != "", "secret").otherwise(
            F.get(names, name_index)["kind"]
        )
        return F.struct(match.alias("mention"), known_kind.alias("kind"))

    full_matches, secrets = (
        F.regexp_extract_all(F.col("row")[TEXT], mention_pattern(names), group)
        for group in (0, 1)
    )
    matches = F.zip_with(full_matches, secrets, with_known_kind)
    return (
        flagged_rows.select("row_id", F.posexplode(matches).alias("position", "found"))
        .select("row_id", "position", "found.*")
        .withColumn("kind", classify_mention(mention, kind))
        .withColumn("value", normalize_mention(mention, kind))
        .withColumn(
            "value",
            F.when(has_valid_check_digits(F.col("value"), kind), F.col("value")),
        )
    )


def _replace_mentions(docs: DataFrame, key: str, report_col: str) -> DataFrame:
    """Replace PII mentions with surrogates and list the replacements in `report_col`."""
    if not key:
        raise ValueError("surrogates need a key")
    scanned = materialize(_scan(docs), "pii-scan")
    flagged_rows = scanned.where(F.col("names").isNotNull())
    mentions = materialize(_extract_mentions(flagged_rows), "mentions")
    surrogates = assign_surrogates(mentions.dropna(), key).select(
        _entity_key().alias("entity"), "surrogate"
    )
    replacement = match_mention_format(
        *map(F.col, ("mention", "kind", "value", "surrogate"))
    )
    edit = F.struct(
        "position",
        "mention",
        "kind",
        F.when(F.col("value").isNotNull(), replacement).alias("surrogate"),
    )
    edits = (
        join_large_lookup(
            mentions.withColumn("entity", _entity_key()),
            surrogates,
            "entity",
            "left",
            spread_by=["row_id"],
        )
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    )

    segments = F.split(F.col("row")[TEXT], mention_pattern(F.col("names")))
    text = interleave(
        segments,
        F.transform("edits", lambda x: F.coalesce(x["surrogate"], x["mention"])),
    )
    applied_edits = F.filter("edits", lambda x: x["surrogate"].isNotNull())
    updated_rows = flagged_rows.join(edits, "row_id").select(
        F.col("row").withField(TEXT, text).alias("row"),
        F.transform(applied_edits, lambda x: x.dropFields("position", "mention")).alias(
            report_col
        ),
    )
    clean_rows = scanned.where(F.col("names").isNull()).select(
        "row", F.array().alias(report_col)
    )
    rows = updated_rows.union(clean_rows).select("row.*", report_col)
    if (n_chars_type := dict(docs.dtypes).get("n_chars")) in ("int", "bigint"):
        n_chars = F.when(
            F.size(report_col) > 0, F.length(TEXT).cast(n_chars_type)
        ).otherwise(F.col("n_chars"))
        rows = rows.withColumn("n_chars", n_chars)
    return rows


def replace_pii(docs: DataFrame, key: str, report_as: str | None = None) -> DataFrame:
    """Return every row of `docs` with the PII in its `text` replaced by surrogates.

    Covers email and IP addresses, phone, card, bank account and social security numbers, secrets, and
    names in Latin, Cyrillic or Greek script. A name must follow a title or begin with a known given name;
    its parts are then replaced throughout the text. Numbers with invalid check digits are left unchanged.

    `key` makes the surrogates reproducible. Anyone with the key or the job's query plans can test guesses of
    the original values. If `report_as` is given, that column lists each replacement's `kind` and `surrogate`
    in order. An integer `n_chars` column is recomputed for modified texts; all other columns pass through.

    Null, blank and PII-free texts are left unchanged and are not shuffled. Duplicate rows get the same text,
    ids may be null, and empty input yields empty output. The scratch tables retain the original texts until
    the application ends.
    """
    report_col = temp_column_name()
    rows = _replace_mentions(docs, key, report_col)
    return (rows.withColumn(report_as, F.col(report_col)) if report_as else rows).drop(
        report_col
    )
