"""Exact Jaccard similarity self-join over word shingles, using set relations to skip comparisons.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join", 2017:

1. `shingles` sorts each set by ascending frequency and prunes sets with too few shared shingles to match.
2. Identical sets are deduplicated, and highly similar sets are grouped into families (`set_families`).
3. Families are indexed by prefix, and the posting lists are scanned block by block (`prefix_index`).
4. For each candidate pair of families, every member's links are derived from those of its family's leader.

When only connected components are needed, a cheap first pass connects very large groups of near duplicates.
Each group gets a `circle` id, and sets with the same id need no further comparison.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import each_list
from wattloom.llm.documents import (
    DOC_ID,
    ROW_KEY,
    ColumnBatch,
    map_batches,
    row_key,
    temp_column_name,
)
from wattloom.llm.prefix_index import candidate_pairs
from wattloom.llm.set_families import (
    FAMILY_TYPE,
    Family,
    SharedSet,
    build_family,
    links,
    get_prefix_tokens,
    group_similar_sets,
)
from wattloom.llm.shingles import find_shared_shingles
from wattloom.operators.components import connected_components
from wattloom.operators.joins import join_large_lookup, repartition_for_parallelism
from wattloom.sources.storage import materialize, materialize_and_release

SHINGLE_WORDS = 5
THRESHOLD = 0.75
TILE = 1024
FAMILIES_PER_BATCH = 32
# A family's candidates are split into buckets (`lot`) of up to this many consecutive ids, so they can run in parallel.
LOT_FAMILIES = 16
# Run the extra first pass when the sets sharing one minimum hash fill more than this many families.
CROWD_FAMILIES = 8


def _build_family_batches(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, max_members: int
) -> Iterator[ColumnBatch]:
    def iter_sets() -> Iterator[tuple[int | None, int, SharedSet]]:
        for batch in batches:
            scalars = batch.select(
                ["circle", "least_hash", "set_key", "copies", "size"]
            ).to_pydict()
            circle_ids, min_hashes, *set_fields = scalars.values()
            yield from zip(
                circle_ids,
                min_hashes,
                map(SharedSet, *set_fields, each_list(batch["tokens"])),
            )

    all_groups = (
        (circle_id, group)
        for (circle_id, _), members in groupby(iter_sets(), itemgetter(0, 1))
        for group in group_similar_sets(map(itemgetter(2), members), max_members)
    )
    while chunk := list(islice(all_groups, FAMILIES_PER_BATCH)):
        circle_ids, groups = zip(*chunk)
        tokens, reaches = zip(
            *(get_prefix_tokens(group, threshold) for group in groups)
        )
        yield {
            "circle": circle_ids,
            "members": [build_family(group, threshold) for group in groups],
            "size": [min(member.size for member in group) for group in groups],
            "token": tokens,
            "reach": reaches,
        }


def _build_families(
    sets: DataFrame, threshold: Fraction, max_members: int
) -> DataFrame:
    """Deduplicate the sets and group similar ones into families.

    Range partitioning by signature makes similar sets adjacent and splits large groups evenly. A family
    cannot span partitions, so the partition count is capped to leave about one full family or more in each.
    """
    sort_columns = ["circle", "signature", "set_key"]
    distinct_sets = sets.groupBy(sort_columns).agg(
        F.count("*").alias("copies"),
        F.first("size").alias("size"),
        F.first("tokens").alias("tokens"),
    )
    partitioned = distinct_sets.repartitionByRange(*sort_columns).coalesce(
        1 + distinct_sets.count() // max_members
    )
    families = map_batches(
        partitioned.sortWithinPartitions(sort_columns).withColumn(
            "least_hash", F.col("signature")[0]
        ),
        partial(_build_family_batches, threshold=threshold, max_members=max_members),
        f"circle long, members {FAMILY_TYPE}, size long, token array<long>, reach array<long>",
    )
    return materialize_and_release(
        families.withColumn("family", F.monotonically_increasing_id()), "families"
    )


def _derive_links(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[ColumnBatch]:
    def iter_keyed_families() -> Iterator[tuple[tuple[int, int], Family]]:
        for batch in batches:
            members = map(Family, *map(each_list, batch["members"].flatten()))
            yield from zip(
                zip(batch["host"].to_pylist(), batch["lot"].to_pylist()), members
            )

    buckets = (
        map(itemgetter(1), bucket)
        for _, bucket in groupby(iter_keyed_families(), itemgetter(0))
    )
    link_rows = (
        link for bucket in buckets for link in links(next(bucket), bucket, threshold)
    )
    while chunk := list(islice(link_rows, 1 << 16)):
        yield dict(zip(("set_key", "anchor", "n_links"), zip(*chunk)))


def _links(
    families: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the links within each family and between each family (`host`) and its candidates, bucket by bucket."""
    pairs = materialize(candidates.toDF("host", "family"), "candidates")
    symmetric_pairs = pairs.union(pairs.select("family", "host")).withColumn(
        "lot", F.expr(f"family DIV {LOT_FAMILIES}")
    )
    bucket_rows = symmetric_pairs.union(
        symmetric_pairs.withColumn("family", F.col("host")).distinct()
    )
    bucket_rows = join_large_lookup(
        bucket_rows,
        families.select("family", "members"),
        "family",
        spread_by=["host", "lot"],
    )
    inter_family = map_batches(
        repartition_for_parallelism(bucket_rows, "host", "lot").sortWithinPartitions(
            "host", "lot", F.col("family") != F.col("host")
        ),
        partial(_derive_links, threshold=threshold),
        "set_key binary, anchor binary, n_links long",
    )
    members = F.col("members")
    anchors = F.transform(members["anchors"], lambda index: members["keys"][index])
    intra_family = families.select(
        F.inline(F.arrays_zip(members["keys"], anchors, members["n_links"]))
    )
    return materialize(
        inter_family.union(
            intra_family.toDF(*inter_family.columns).where(F.col("n_links") > 0)
        ),
        "links",
    )


def _find_linked_sets(set_links: DataFrame) -> DataFrame:
    """Return each linked set with its link count and `root`, the minimum key in its connected component."""
    edges = set_links.where(F.col("set_key") != F.col("anchor")).select(
        F.greatest("set_key", "anchor").alias("high"),
        F.least("set_key", "anchor").alias("low"),
    )
    roots = connected_components(edges).toDF("set_key", "root")
    return (
        set_links.unionByName(roots, allowMissingColumns=True)
        .groupBy("set_key")
        .agg(F.sum("n_links").alias("n_links"), F.min("root").alias("root"))
    )


def _assign_connected_groups(
    families: DataFrame, threshold: Fraction, tile: int
) -> DataFrame:
    """Assign a `circle` id to each large group of sets that can be connected using one candidate per family.

    That candidate (`hub`) is the largest family in the longest posting list that contains the family.
    """
    postings = families.select(
        "family",
        F.size("members.keys").alias("n_members"),
        F.explode("token").alias("token"),
    )
    largest_family = F.max_by("family", F.struct("n_members", "family"))
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("length"), largest_family.alias("hub")
    )
    hub_pairs = (
        join_large_lookup(postings, token_stats, "token", spread_by=["family"])
        .groupBy("family")
        .agg(F.max_by("hub", F.struct("length", "hub")).alias("hub"))
    )
    linked_sets = _find_linked_sets(
        _links(families, hub_pairs.where(F.col("family") != F.col("hub")), threshold)
    )
    large_components = (
        linked_sets.dropna().groupBy("root").count().where(F.col("count") > tile)
    )
    members = join_large_lookup(
        linked_sets, large_components, "root", spread_by=["set_key"]
    )
    return materialize(
        members.selectExpr("set_key", "root AS anchor", "xxhash64(root) AS circle"),
        "circles",
    )


def _find_all_links(
    sets: DataFrame, threshold: Fraction, tile: int, count_links: bool
) -> DataFrame:
    """Find links between sets. Unless `count_links` is set, skip pairs already known to be connected."""
    families = _build_families(
        sets.withColumn("circle", F.lit(None).cast("long")), threshold, tile
    )
    min_hash_counts = sets.groupBy(F.col("signature")[0]).agg(
        F.count_distinct("set_key").alias("n_sets")
    )
    if (
        count_links
        or min_hash_counts.where(F.col("n_sets") > CROWD_FAMILIES * tile).isEmpty()
    ):
        return _links(families, candidate_pairs(families, tile), threshold)
    connected_groups = _assign_connected_groups(families, threshold, tile)
    families = _build_families(
        join_large_lookup(
            sets, connected_groups, "set_key", "left", spread_by=[ROW_KEY]
        ),
        threshold,
        tile,
    )
    return _links(families, candidate_pairs(families, tile), threshold).unionByName(
        connected_groups, allowMissingColumns=True
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float, tile: int, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their component `root`, and the components with their size and `first` row."""
    exact_threshold = Fraction(str(threshold)).limit_denominator(1_000_000)
    if not 0 < exact_threshold <= 1 or shingle_words < 1 or tile < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingle_words and tile positive"
        )
    sets = materialize_and_release(
        find_shared_shingles(docs, shingle_words, exact_threshold), "shingle-sets"
    )
    linked_sets = _find_linked_sets(
        _find_all_links(
            sets.dropna(subset="tokens"), exact_threshold, tile, count_links
        )
    )
    rows = join_large_lookup(
        sets.drop("tokens", "signature"),
        linked_sets,
        "set_key",
        "left",
        spread_by=[ROW_KEY],
    )
    rows = materialize(
        rows.withColumn("root", F.coalesce("root", "set_key")).drop("set_key"),
        "linked-rows",
    )
    first_row = F.min(F.struct(F.col(DOC_ID).isNull(), DOC_ID, ROW_KEY))
    return rows, rows.groupBy("root").agg(
        first_row.alias("first"), F.count("*").alias("component_size")
    )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile: int = TILE,
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `n_links` and `component_size` for each row of `docs`.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. Two rows are linked if the Jaccard
    similarity of their shingle sets is at least `threshold`. `n_links` is the number of other rows linked
    to a row, and `component_id` is the minimum id in its connected component, including its own.

    A text shorter than `shingle_words` words is a single shingle. A null or blank text has no shingles and
    no links. Duplicate rows are linked like any other identical texts. Rows with a null id are linked too,
    but `component_id` is null only if every id in the component is null. Other columns are ignored.

    `tile` is the maximum number of sets per family and of entries per posting list segment. It bounds task
    memory and never affects the result. Exact duplicates are compared once, regardless of their number.
    Counting links within a group of distinct near duplicates costs one matrix product per pair of families.
    With `count_links=False`, `n_links` is omitted and the same components cost about one product per family.
    """
    rows, components = _assign_components(
        docs, shingle_words, threshold, tile, count_links
    )
    joined = join_large_lookup(rows, components, "root", spread_by=[ROW_KEY]).select(
        DOC_ID,
        F.col("size").alias("n_shingles"),
        F.col("first")[DOC_ID].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("size") > 0, F.col("component_size"))
        .otherwise(1)
        .alias("component_size"),
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile: int = TILE,
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` component, preserving all columns.

    Null ids sort last. Rows with the same id and text are deduplicated, even if the text is blank.
    """
    key_column = temp_column_name()
    _, components = _assign_components(
        docs, shingle_words, threshold, tile, count_links=False
    )
    retained_keys = components.select(F.col("first")[ROW_KEY].alias(key_column))
    return (
        docs.withColumn(key_column, row_key())
        .dropDuplicates([key_column])
        .join(retained_keys, key_column, "left_semi")
        .select(docs["*"])
    )
