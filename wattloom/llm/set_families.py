"""Families of highly similar sets, delta-encoded as edits against one reference set, the leader.

Near-duplicates have nearly the same overlaps with other sets. The leaders of two families are intersected
once, and the overlap of any two members is derived from that and their edits, with no further full intersections.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from math import ceil
from typing import NamedTuple

import numpy as np

from wattloom.llm.arrays import lookup_sorted, lengths_to_row_indices
from wattloom.llm.shingles import EXACT_FREQUENCIES, HASH_BITS

# A family stops accepting members once it holds about this many tokens.
FAMILY_TOKENS = 1 << 20
# Several families stay open at once so that an outlier set does not close a large family early.
MAX_OPEN_FAMILIES = 8
# Number of tokens per block when multiplying edits as dense matrices.
SLAB_TOKENS = 2048


class SharedSet(NamedTuple):
    """A distinct set with its document count, its size, and the sorted tokens it shares with other documents."""

    key: bytes
    copies: int
    size: int
    tokens: np.ndarray


class Family(NamedTuple):
    """Relative to the leader, member `editors[i]` adds token `edits[i]` if `signs[i]` is 1 and removes it if -1.

    For each member, `n_links` is the number of links each of its documents has within the family, and
    `anchors` is the index of the member that represents its connected component.
    """

    keys: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    leader: np.ndarray
    editors: np.ndarray
    edits: np.ndarray
    signs: np.ndarray
    anchors: np.ndarray
    n_links: np.ndarray


FAMILY_TYPE = f"struct<keys: array<binary>, {', '.join(f'{name}: array<long>' for name in Family._fields[1:])}>"


def _is_similar(leader: SharedSet, candidate: SharedSet) -> bool:
    """Return whether the Dice coefficient of the two sets' tokens is at least 0.5."""
    return 4 * np.count_nonzero(
        lookup_sorted(leader.tokens, candidate.tokens)[0]
    ) >= len(leader.tokens) + len(candidate.tokens)


def group_similar_sets(
    sets: Iterable[SharedSet], max_members: int
) -> Iterator[list[SharedSet]]:
    """Greedily group a stream of sets. Each set joins the largest open group whose first set is similar to it."""
    open_groups: list[list[SharedSet]] = []
    for member in sets:
        match_index = next(
            (
                index
                for index, group in enumerate(open_groups)
                if _is_similar(group[0], member)
            ),
            None,
        )
        group = [] if match_index is None else open_groups.pop(match_index)
        group.append(member)
        if len(open_groups) == MAX_OPEN_FAMILIES:
            yield open_groups.pop()
        if (
            len(group) == max_members
            or len(group) * len(group[0].tokens) >= FAMILY_TOKENS
        ):
            yield group
        else:
            open_groups = sorted([group, *open_groups], key=len, reverse=True)
    yield from open_groups


def build_family(group: list[SharedSet], threshold: Fraction) -> Family:
    """Delta-encode a group against its first set, with members sorted by key, and compute the links between them."""
    leader = group[0].tokens
    keys, copies, sizes, token_sets = zip(*sorted(group, key=lambda member: member.key))
    added = [tokens[~lookup_sorted(leader, tokens)[0]] for tokens in token_sets]
    removed = [leader[~lookup_sorted(tokens, leader)[0]] for tokens in token_sets]
    is_removal, member_indices = np.divmod(
        lengths_to_row_indices([len(edits) for edits in added + removed]), len(group)
    )
    member_fields = np.array(keys, object), np.array(copies), np.array(sizes)
    edit_fields = member_indices, np.concatenate(added + removed), 1 - 2 * is_removal
    family = Family(
        *member_fields,
        leader,
        *edit_fields,
        anchors=np.arange(len(group)),
        n_links=np.array(copies) - 1,
    )
    if len(group) == 1:
        return family
    adjacency = _jaccard_match_matrix(family, family, threshold) | np.eye(
        len(group), dtype=bool
    )
    return family._replace(
        anchors=_label_components(adjacency)[0], n_links=adjacency @ family.copies - 1
    )


def get_prefix_tokens(
    group: list[SharedSet], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group's prefix-filter tokens and each token's *reach*, the maximum size of a matching set.

    If one set has `remaining` tokens from the first token it shares with another, their overlap is at most
    `remaining`. This bounds the other set's size, and the bound decreases with the token's position.
    Tokens that occur in no set outside the group are dropped.
    """
    prefixes, size_bounds = [], []
    for member in group:
        remaining = np.arange(len(member.tokens), ceil(threshold * member.size) - 1, -1)
        prefixes.append(member.tokens[: len(remaining)])
        size_bounds.append(
            remaining
            + remaining * threshold.denominator // threshold.numerator
            - member.size
        )
    tokens, token_indices = np.unique(np.concatenate(prefixes), return_inverse=True)
    max_sizes = np.zeros(len(tokens), np.int64)
    np.maximum.at(max_sizes, token_indices, np.concatenate(size_bounds))
    doc_counts = np.bincount(
        token_indices,
        np.repeat(
            [member.copies for member in group], [len(prefix) for prefix in prefixes]
        ),
    )
    is_group_only = (tokens >> HASH_BITS == doc_counts) & (
        doc_counts < EXACT_FREQUENCIES
    )
    return tokens[~is_group_only], max_sizes[~is_group_only]


def _overlap_deltas(family: Family, tokens: np.ndarray) -> np.ndarray:
    """Return each member's overlap with the sorted tokens minus the leader's overlap."""
    found = lookup_sorted(tokens, family.edits)[0]
    return np.bincount(
        family.editors[found], family.signs[found], len(family.keys)
    ).astype(np.int64)


def _edit_matrix(family: Family, tokens: np.ndarray) -> np.ndarray:
    found, token_indices = lookup_sorted(tokens, family.edits)
    matrix = np.zeros((len(family.keys), len(tokens)), np.float32)
    matrix[family.editors[found], token_indices] = family.signs[found]
    return matrix


def count_overlaps(left: Family, right: Family) -> np.ndarray:
    """Return the matrix of intersection sizes between the members of two families."""
    leader_overlap = np.count_nonzero(lookup_sorted(left.leader, right.leader)[0])
    overlaps = (
        leader_overlap
        + _overlap_deltas(left, right.leader)[:, None]
        + _overlap_deltas(right, left.leader)
    )
    edited_in_both = np.intersect1d(left.edits, right.edits)
    for start in range(0, len(edited_in_both), SLAB_TOKENS):
        token_block = edited_in_both[start : start + SLAB_TOKENS]
        overlaps += (
            _edit_matrix(left, token_block) @ _edit_matrix(right, token_block).T
        ).astype(np.int64)
    return overlaps


def _jaccard_match_matrix(
    left: Family, right: Family, threshold: Fraction
) -> np.ndarray:
    overlaps = count_overlaps(left, right)
    return (
        overlaps * threshold.denominator
        >= (left.sizes[:, None] + right.sizes - overlaps) * threshold.numerator
    )


def _label_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of an adjacency matrix with the lowest row index in its connected component."""
    row_labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], len(row_labels)).min(
            axis=0
        )
        new_labels = row_labels[
            np.minimum(
                row_labels,
                np.where(adjacency, column_labels, len(row_labels)).min(axis=1),
            )
        ]
        if np.array_equal(new_labels, row_labels):
            return row_labels, column_labels
        row_labels = new_labels


def links(
    family: Family, candidates: Iterable[Family], threshold: Fraction
) -> Iterator[tuple[bytes, bytes, int]]:
    """Yield a family's links to candidate families as (key, connected key, link count) rows.

    Matching pairs are never enumerated. Each candidate adds only the edges that connect its anchors to the
    family's, usually one. Each linked member then gets one row with its total link count across all candidates.
    """
    n_links = np.zeros(len(family.keys), np.int64)
    for candidate in candidates:
        adjacency = _jaccard_match_matrix(family, candidate, threshold)
        n_links += adjacency @ candidate.copies
        for side, labels in zip((family, candidate), _label_components(adjacency)):
            has_label = labels < len(adjacency)
            edges = set(
                zip(
                    side.keys[side.anchors[has_label]],
                    family.keys[family.anchors[labels[has_label]]],
                )
            )
            yield from ((key, anchor, 0) for key, anchor in edges if key != anchor)
    yield from (
        (key, key, count) for key, count in zip(family.keys, n_links.tolist()) if count
    )
