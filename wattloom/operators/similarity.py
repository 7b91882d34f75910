"""Exact top-k search for the most correlated series within a zone.

Every candidate in the zone is scored without materializing pairs as rows or loading a whole zone into one
task. A zone's series are hash-partitioned into blocks of about `block_size`, and their history is split into
chunks of `chunk_hours`. For each tile (one block of subjects by one block of candidates), a task multiplies
the blocks one chunk at a time and returns the top matches per subject. Spark then ranks those across tiles.
Neither size affects the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.clock import to_epoch_hours
from wattloom.functions.moments import NOISE_TOLERANCE, RANKING_DECIMALS
from wattloom.operators.correlation import drop_zero_totals
from wattloom.operators.day_rows import aggregate_hourly
from wattloom.operators.joins import join_lookup
from wattloom.operators.register import distinct_pairs
from wattloom.schemas import SUBSTATION, TIME, TOTAL

BLOCK_SIZE = 512
CHUNK_HOURS = 2048
MIN_PAIRS = 48
TILE_KEYS = ["zone_id", "subject_block", "candidate_block"]
# A variance below this fraction of its sum of squares has lost too much precision to cancellation and is recomputed.
CANCELLATION_THRESHOLD = 1e-3


class _SeriesChunk(NamedTuple):
    """The points of one series within one time chunk. `side` is 0 for a subject and 1 for a candidate."""

    tile: tuple
    chunk: int
    side: int
    name: str
    times: np.ndarray
    values: np.ndarray


class _Moments(NamedTuple):
    """Statistics for each subject-candidate pair over their shared timestamps.

    The last four fields have one entry per side. Sums of squares and products are mean-centred. Where
    the values clearly vary, `lows` and `highs` are infinite rather than exact.
    """

    n: np.ndarray
    products: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def _iter_series_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[_SeriesChunk]:
    for batch in batches:
        offsets = np.cumsum(batch["points"].value_lengths().to_numpy())[:-1]
        points = (
            np.split(field.to_numpy(), offsets)
            for field in batch["points"].flatten().flatten()
        )
        tiles = zip(*(batch[name].to_pylist() for name in TILE_KEYS))
        yield from map(
            _SeriesChunk,
            tiles,
            *(batch[name].to_pylist() for name in ("chunk", "side", "name")),
            *points,
        )


def _centre_rows(values: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's mean over `mask` and its deviations from that mean, with 0 where `mask` is false."""
    means = np.sum(values, axis=-1, where=mask) / np.maximum(mask.sum(axis=-1), 1)
    return means, np.where(mask, values - means[..., None], 0.0)


def _compute_moments(x: np.ndarray, y: np.ndarray, min_span: float) -> _Moments:
    """Compute pairwise moments between the rows of `x` and the rows of `y`. NaN marks a missing value."""
    (mean_x, dx), (mean_y, dy) = _centre_rows(x, ~np.isnan(x)), _centre_rows(
        y, ~np.isnan(y)
    )
    has_x = 1.0 - np.isnan(x)
    has_y = 1.0 - np.isnan(y)
    n = has_x @ has_y.T
    sums = np.array([dx @ has_y.T, has_x @ dy.T])
    raw_squares = np.array([dx**2 @ has_y.T, has_x @ (dy**2).T])
    shifts = sums / np.maximum(n, 1)
    products = dx @ dy.T - sums[0] * shifts[1]
    squares = raw_squares - sums * shifts
    means = shifts + np.broadcast_arrays(mean_x[:, None], mean_y)
    highs = np.where([n > 0] * 2, np.inf, np.nan)
    lows = -highs
    unstable_pairs = np.argwhere(
        (
            (squares - CANCELLATION_THRESHOLD * raw_squares).min(axis=0)
            <= n * min_span**2
        )
        & (n > 0)
    )
    for start in range(0, len(unstable_pairs), BLOCK_SIZE):
        i, j = unstable_pairs[start : start + BLOCK_SIZE].T
        both_present = ~np.isnan(x[i] + y[j])
        pairs = np.where(both_present, [x[i], y[j]], np.nan)
        means[:, i, j], deviations = _centre_rows(pairs, both_present)
        products[i, j], squares[:, i, j] = deviations.prod(axis=0).sum(axis=-1), (
            deviations**2
        ).sum(axis=-1)
        lows[:, i, j], highs[:, i, j] = np.nanmin(pairs, axis=-1), np.nanmax(
            pairs, axis=-1
        )
    return _Moments(n, products, means, squares, lows, highs)


def _merge_moments(earlier: _Moments, later: _Moments) -> _Moments:
    """Merge `earlier` into `later` in place and return it (Chan et al., 1979). `later` may have more series."""
    overlap = np.s_[..., : earlier.n.shape[0], : earlier.n.shape[1]]
    n, products, means, squares, lows, highs = (values[overlap] for values in later)
    weight = earlier.n / np.maximum(earlier.n + n, 1)
    deltas = earlier.means - means
    products += earlier.products + deltas[0] * deltas[1] * n * weight
    squares += earlier.squares + deltas**2 * n * weight
    means += deltas * weight
    n += earlier.n
    np.fmin(lows, earlier.lows, out=lows)
    np.fmax(highs, earlier.highs, out=highs)
    return later


def _top_matches_in_tile(
    tile: Iterable[_SeriesChunk], top: int, peers: bool
) -> pa.RecordBatch:
    min_span = 0 if peers else NOISE_TOLERANCE
    acc = None
    row_indices: tuple[dict[str, int], dict[str, int]] = ({}, {})
    for _, chunk in groupby(tile, attrgetter("chunk")):
        indexed_series = [
            (
                series,
                row_indices[series.side].setdefault(
                    series.name, len(row_indices[series.side])
                ),
            )
            for series in chunk
        ]
        times = np.unique(
            np.concatenate([series.times for series, _ in indexed_series])
        )
        matrices = [np.full((len(names), len(times)), np.nan) for names in row_indices]
        for series, row_idx in indexed_series:
            matrices[series.side][
                row_idx, np.searchsorted(times, series.times)
            ] = series.values
        moments = _compute_moments(*matrices, min_span)
        acc = _merge_moments(acc, moments) if acc else moments

    subjects, candidates = (np.array(list(names), object) for names in row_indices)
    span = (acc.highs - acc.lows).min(axis=0)
    is_valid = (
        (acc.n >= MIN_PAIRS)
        & (span > 0)
        & (span >= min_span)
        & ~(peers & (subjects[:, None] == candidates))
    )
    r = acc.products / np.sqrt(np.where(is_valid, acc.squares.prod(axis=0), np.nan))
    score = np.round(r if peers else np.abs(r), RANKING_DECIMALS)
    name_order = np.argsort(candidates)
    top_indices = name_order[
        np.argsort(-score[:, name_order], axis=1, kind="stable")[:, :top]
    ]
    i, rank = np.nonzero(~np.isnan(np.take_along_axis(score, top_indices, axis=1)))
    j = top_indices[i, rank]
    return pa.record_batch(
        {
            SUBSTATION: pa.array(subjects[i], pa.string()),
            "candidate": pa.array(candidates[j], pa.string()),
            "score": score[i, j],
            "r": r[i, j],
            "n_pairs": acc.n[i, j].astype(np.int64),
        }
    )


def _top_matches_per_tile(
    batches: Iterable[pa.RecordBatch], top: int, peers: bool
) -> Iterator[pa.RecordBatch]:
    return (
        _top_matches_in_tile(tile, top, peers)
        for _, tile in groupby(_iter_series_chunks(batches), attrgetter("tile"))
    )


def _pack_series(
    df: DataFrame, name_col: str, value_col: str, chunk_hours: int
) -> DataFrame:
    """Collect each series into one array of points per time chunk, dropping short and constant series."""
    series_window = Window.partitionBy("name")
    values = F.col("points")["value"]
    has_enough_points = F.sum(F.size("points")).over(series_window) >= MIN_PAIRS
    has_variance = F.max(F.array_max(values)).over(series_window) > F.min(
        F.array_min(values)
    ).over(series_window)
    return (
        df.repartition(name_col)
        .groupBy(
            F.col(name_col).alias("name"),
            F.floor(to_epoch_hours(TIME) / chunk_hours).alias("chunk"),
        )
        .agg(
            F.collect_list(F.struct(TIME, F.col(value_col).alias("value"))).alias(
                "points"
            )
        )
        .withColumn("is_usable", has_enough_points & has_variance)
        .where("is_usable")
    )


def _rank_candidates(
    totals: DataFrame,
    candidates: DataFrame | None,
    register: DataFrame,
    top: int,
    block_size: int,
    chunk_hours: int,
) -> DataFrame:
    """Rank the packed node prices in `candidates` for each substation, or its peer substations if `None`."""
    peers = candidates is None
    subjects = _pack_series(drop_zero_totals(totals), SUBSTATION, TOTAL, chunk_hours)
    key_cols = {
        "subject": SUBSTATION,
        "candidate": SUBSTATION if peers else "resource_node",
    }
    block_counts_df = register.groupBy("zone_id").agg(
        *(
            F.ceil(F.count_distinct(key) / block_size).alias(f"{side}_blocks")
            for side, key in key_cols.items()
        )
    )

    def assign_tiles(series_df: DataFrame, side: str, other_side: str) -> DataFrame:
        members_df = distinct_pairs(
            register, key_cols[side], "zone_id"
        ).withColumnRenamed(key_cols[side], "name")
        member_blocks_df = join_lookup(
            members_df, block_counts_df, "zone_id", spread_by=["name"]
        )
        return series_df.join(member_blocks_df, "name").select(
            *("zone_id", "name", "chunk", "points"),
            F.lit(list(key_cols).index(side)).alias("side"),
            F.pmod(F.xxhash64("name"), f"{side}_blocks").alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )

    tiled_df = assign_tiles(subjects, "subject", "candidate")
    tiled_df = tiled_df.unionByName(
        assign_tiles(subjects if peers else candidates, "candidate", "subject")
    )
    sorted_df = tiled_df.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "chunk"
    )
    tile_matches_df = sorted_df.mapInArrow(
        partial(_top_matches_per_tile, top=top, peers=peers),
        f"{SUBSTATION} string, candidate string, score double, r double, n_pairs bigint",
    )
    rank_window = Window.partitionBy(SUBSTATION).orderBy(F.desc("score"), "candidate")
    return (
        tile_matches_df.dropDuplicates([SUBSTATION, "candidate"])
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top)
        .select(SUBSTATION, "rank_no", "candidate", "r", "n_pairs")
    )


def find_correlated_peers(
    totals: DataFrame,
    register: DataFrame,
    top: int = 3,
    block_size: int = BLOCK_SIZE,
    chunk_hours: int = CHUNK_HOURS,
) -> DataFrame:
    """Rank each substation's same-zone peers by output correlation, over the hours when both are non-zero."""
    return _rank_candidates(
        totals, None, register, top, block_size, chunk_hours
    ).withColumnRenamed("candidate", "peer")


def find_correlated_nodes(
    totals: DataFrame,
    node_prices: DataFrame,
    register: DataFrame,
    top: int = 3,
    block_size: int = BLOCK_SIZE,
    chunk_hours: int = CHUNK_HOURS,
) -> DataFrame:
    """Rank each substation's same-zone nodes by the absolute correlation of their price with its output."""
    prices_df = aggregate_hourly(node_prices, "resource_node", "lmp", "avg")
    ranked_df = _rank_candidates(
        totals,
        _pack_series(prices_df, "resource_node", "lmp", chunk_hours),
        register,
        top,
        block_size,
        chunk_hours,
    )
    return ranked_df.withColumnRenamed("candidate", "resource_node")
