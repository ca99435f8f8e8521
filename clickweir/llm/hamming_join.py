"""Match 64-bit fingerprints within a Hamming distance using a grid range join on segment popcounts.

Each fingerprint is embedded as a point with one axis per two-bit segment, holding that segment's popcount.
Flipping a bit moves the point by one, so the Manhattan distance is a lower bound on the Hamming distance.

Axes are assigned round-robin to `distance // 2 + 1` grids of unit cells, so points within the distance are
at most one step apart in at least one grid. In each grid, a point is indexed in one cell (the build side,
flagged `resident`) and probes that cell and those one step higher (the probe side). Candidate pairs are
filtered by full Manhattan distance, then verified by exact Hamming distance. Two-bit segments give the
most cells, because the popcounts of wider segments concentrate around their mean.

The number of cells is fixed, so billions of fingerprints put thousands in each cell. Cells with many
build rows are therefore subdivided into finer grids over the axes on which those rows differ.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.batches import (
    Batches,
    expand_ranges,
    map_batches,
    chunk_slices,
    run_start_mask,
    align_batches_to_key,
)
from clickweir.llm.corpus import store
from clickweir.operators.joins import lookup_join
from clickweir.runtime import shuffle_width

MIN_TILE_ROWS = 2**11
MAX_TILE_ROWS = 2**18

_NUM_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_BITS = np.uint64(1) << np.arange(2 * _NUM_SEGMENTS, dtype=np.uint64)
_AXIS_MASKS = _BITS[::2] | _BITS[1::2]
_BRUTE_FORCE_THRESHOLD = 256
_PAIRS_PER_STEP = 2**20
_TILES_PER_TASK = 8
_TILE_KEY = ("grid", "cell", "across", "down")

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int | None = None
) -> DataFrame:
    """Return (`source`, `target`) edges with the same connected components as all close pairs of distinct `fingerprint`s.

    Skewed cells are split into tiles of about `tile_rows` rows (by default a bounded fraction of a task's
    rows), so no task holds such a cell in full. Tiling affects work distribution but never connectivity.
    Each task returns a spanning forest of its close pairs, so dense clusters of near-duplicates yield few edges.
    """
    if not 0 <= max_distance < 2 * _NUM_SEGMENTS:
        raise ValueError("the distance must be 0 to 63 bits")

    def build_spanning_forest(batches: Batches) -> Batches:
        for batch in align_batches_to_key(batches, *_TILE_KEY):
            nodes, node_idx = np.unique(
                batch["fingerprint"].to_numpy(), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for probe_rows, build_rows in _find_close_pairs(batch, max_distance):
                _union_trees(roots, node_idx[probe_rows], node_idx[build_rows])
            has_parent = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
            )

    # Each fingerprint explodes into many entries, so partitioning by input file size would give too few tasks.
    repartitioned_df = fingerprints_df.repartition(
        shuffle_width(fingerprints_df.sparkSession), "fingerprint"
    )
    num_grids = _num_grids(max_distance)
    tiles_df = _assign_tiles(
        _assign_grid_cells(repartitioned_df, num_grids),
        tile_rows or _choose_tile_rows(fingerprints_df, num_grids),
    )
    sorted_df = tiles_df.repartition(*_TILE_KEY).sortWithinPartitions(
        "cell", *_TILE_KEY, F.desc("resident")
    )
    return map_batches(sorted_df, build_spanning_forest, "source bigint, target bigint")


def _num_grids(max_distance: int) -> int:
    return max_distance // 2 + 1


def _choose_tile_rows(fingerprints_df: DataFrame, num_grids: int) -> int:
    """Choose the largest tile size that load balancing and task memory allow, since tiling replicates rows."""
    max_entries = fingerprints_df.count() * (_NUM_SEGMENTS + 2 * num_grids)
    target_rows = (
        max_entries // shuffle_width(fingerprints_df.sparkSession) // _TILES_PER_TASK
    )
    return min(max(target_rows, MIN_TILE_ROWS), MAX_TILE_ROWS)


def _assign_grid_cells(fingerprints_df: DataFrame, num_grids: int) -> DataFrame:
    """For each fingerprint and `grid`, emit a build row (`resident`) for its own `cell` and a row per probed cell.

    `point` stores each popcount in unary (00, 01 or 11), so the Manhattan distance between two points is
    the number of differing bits, and incrementing a coordinate sets one more bit.
    """
    low = f"(fingerprint & {_LOW_BITS}L)"
    high = f"(shiftrightunsigned(fingerprint, 1) & {_LOW_BITS}L)"
    points_df = fingerprints_df.selectExpr(
        "fingerprint", f"{low} | {high} | shiftleft({low} & {high}, 1) AS point"
    )
    entry_structs = []
    for grid in range(num_grids):
        axis_masks = _AXIS_MASKS[grid::num_grids].astype(np.int64)
        entry_structs.append(f"({grid}, {axis_masks.sum()}L, 0L, true)")
        entry_structs.extend(
            f"({grid}, {axis_masks.sum()}L, {step_axis}L, false)"
            for step_axis in (0, *axis_masks)
        )
    incremented_point = f"({_LOW_BITS}L | shiftleft(point & {_LOW_BITS}L, 1))"
    return (
        points_df.selectExpr(
            "*",
            f"inline(array({', '.join(entry_structs)})) AS (grid, axes, step_axis, resident)",
        )
        .filter("step_axis = 0 OR point & step_axis <> step_axis")
        .selectExpr(
            "fingerprint",
            "point",
            "grid",
            f"point & axes | {incremented_point} & step_axis AS cell",
            "resident",
        )
    )


def _assign_tiles(entries_df: DataFrame, tile_rows: int) -> DataFrame:
    """Split each cell into a square of tiles, replicating build entries along one row and probe entries along one column."""
    side_lengths_df = entries_df.groupBy("grid", "cell").agg(
        F.ceil(F.count("*") / tile_rows).cast("int").alias("side")
    )
    joined_df = lookup_join(
        entries_df,
        store(side_lengths_df.filter("side > 1"), "crowded-cells"),
        ["grid", "cell"],
        "left",
    )
    return (
        joined_df.fillna(1, ["side"])
        .selectExpr(
            "*",
            "pmod(hash(fingerprint), side) AS own",
            "explode(sequence(0, side - 1)) AS other",
        )
        .selectExpr(
            *entries_df.columns,
            "IF(resident, own, other) AS across",
            "IF(resident, other, own) AS down",
        )
    )


def _find_close_pairs(batch: pa.RecordBatch, max_distance: int) -> Pairs:
    """Yield the (probe, build) row indices of each tile's pairs within `max_distance`, in bounded chunks."""
    fingerprints, points = (
        batch[name].to_numpy().view(np.uint64) for name in ("fingerprint", "point")
    )
    for left, right in _generate_candidate_pairs(
        batch, points, _num_grids(max_distance)
    ):
        in_range = np.bitwise_count(points[left] ^ points[right]) <= max_distance
        left, right = left[in_range], right[in_range]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]


def _generate_candidate_pairs(
    batch: pa.RecordBatch, points: np.ndarray, num_grids: int
) -> Pairs:
    """Pair each probe row with candidate build rows in its tile. Build rows must come first within each tile."""
    is_tile_start = run_start_mask(*(batch[name].to_numpy() for name in _TILE_KEY))
    tile_idx = np.cumsum(is_tile_start) - 1
    offsets = np.append(np.flatnonzero(is_tile_start), len(is_tile_start))
    is_build = batch["resident"].to_numpy(zero_copy_only=False)
    build_counts = np.bincount(tile_idx[is_build], minlength=len(offsets))
    probe_rows = np.flatnonzero(
        ~is_build & (build_counts[tile_idx] <= _BRUTE_FORCE_THRESHOLD)
    )
    yield from _expand_range_pairs(
        probe_rows, offsets[tile_idx[probe_rows]], build_counts[tile_idx[probe_rows]]
    )
    for dense_tile in np.flatnonzero(build_counts > _BRUTE_FORCE_THRESHOLD):
        rows = np.arange(offsets[dense_tile], offsets[dense_tile + 1])
        yield from _generate_subgrid_pairs(
            points,
            rows[build_counts[dense_tile] :],
            rows[: build_counts[dense_tile]],
            num_grids,
        )


def _generate_subgrid_pairs(
    points: np.ndarray, probe_rows: np.ndarray, build_rows: np.ndarray, num_grids: int
) -> Pairs:
    """Yield candidates from subgrids over the axes where build rows differ, probing up to one step in either direction."""
    differing_bits = np.bitwise_or.reduce(points[build_rows] ^ points[build_rows[0]])
    axis_masks = _AXIS_MASKS[_AXIS_MASKS & differing_bits > 0]
    for mask in {axis_masks[grid::num_grids].sum() for grid in range(num_grids)}:
        # Sorting the probe side too makes the lookups several times faster.
        probe_rows, build_rows = (
            rows[np.argsort(points[rows] & mask)] for rows in (probe_rows, build_rows)
        )
        probe_cells, build_cells = points[probe_rows] & mask, points[build_rows] & mask
        for flip_bit in (0, *_BITS[_BITS & mask > 0]):
            starts, ends = (
                np.searchsorted(build_cells, probe_cells ^ flip_bit, side)
                for side in ("left", "right")
            )
            for matched_probe_rows, positions in _expand_range_pairs(
                probe_rows, starts, ends - starts
            ):
                yield matched_probe_rows, build_rows[positions]


def _expand_range_pairs(
    rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Pairs:
    """Pair each row with every index in its range, yielding bounded chunks."""
    for chunk in chunk_slices(lengths, _PAIRS_PER_STEP):
        yield np.repeat(rows[chunk], lengths[chunk]), expand_ranges(
            starts[chunk], lengths[chunk]
        )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of nodes in place, compressing paths so every node points to the smallest node in its tree."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
