"""A single shard of an impact-ordered index with score-at-a-time search (Anh and Moffat, 2006)."""

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

from clickweir.llm.batches import expand_ranges, run_start_mask

_IMPACT_LEVELS = 64
_RESCORED_PER_RESULT = 8
_RESCORED_PER_STEP = 2**14


class ImpactShard(NamedTuple):
    """Integer vectors sorted by ascending `ids`, with their non-zero components indexed as posting segments.

    A segment lists the rows that share a quantised impact on one axis. Segments are sorted by descending
    magnitude of `impacts`, and the rows of segment i are `postings[offsets[i]:offsets[i + 1]]`.
    """

    ids: np.ndarray
    components: np.ndarray
    axes: np.ndarray
    impacts: np.ndarray
    offsets: np.ndarray
    postings: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "ImpactShard":
        id_order = np.argsort(ids)
        ids, vectors = ids[id_order], vectors[id_order]
        step_size = np.abs(vectors).max(initial=0) // _IMPACT_LEVELS + 1
        quantised = np.sign(vectors) * (np.abs(vectors) // step_size * step_size)
        rows, axes = np.nonzero(quantised)
        impacts = quantised[rows, axes]
        impact_order = np.lexsort((axes, impacts, -np.abs(impacts)))
        rows = rows[impact_order]
        axes = axes[impact_order]
        impacts = impacts[impact_order]
        starts = np.flatnonzero(run_start_mask(axes, impacts))
        return cls(
            ids,
            vectors.ravel(),
            axes[starts],
            impacts[starts],
            np.append(starts, len(rows)),
            rows,
        )

    @property
    def vectors(self) -> np.ndarray:
        return self.components.reshape(len(self.ids), -1)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's exact top k, excluding its own id, as arrays of query indices, vector ids and scores."""
        num_dims = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :num_dims], ((0, 0), (0, max(0, num_dims - queries.shape[1])))
        )
        row_idx, query_idx = np.divmod(
            np.flatnonzero(self._possible_members(query_ids, queries, k)), len(queries)
        )
        scores = np.empty(len(row_idx), np.int64)
        for start in range(0, len(row_idx), _RESCORED_PER_STEP):
            chunk = slice(start, start + _RESCORED_PER_STEP)
            scores[chunk] = np.einsum(
                "ij,ij->i", queries[query_idx[chunk]], self.vectors[row_idx[chunk]]
            )
        top_k = np.lexsort((-scores, query_idx))[
            expand_ranges(0, np.bincount(query_idx)) < k
        ]
        return query_idx[top_k], self.ids[row_idx[top_k]], scores[top_k]

    def _possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a mask of top-k candidates, accumulating segment scores until few candidates remain.

        By Cauchy-Schwarz, a row's unprocessed postings can change its score by at most their norm times the
        query norm. A row is pruned once its upper bound falls below the lower bounds of k other rows.
        """
        query_norms = _norm_upper_bounds(queries)
        residuals = self.vectors.copy()
        score_bound = int(
            max(query_norms.max(), 1) * max(_norm_upper_bounds(residuals).max(), 1)
        )
        # Use the narrowest accumulator dtype that fits. Self-matches start below any attainable score.
        dtype = np.min_scalar_type(-4 * score_bound - 1)
        scores = (self.ids[:, None] == query_ids) * dtype.type(-2 * score_bound - 1)
        weights = np.ascontiguousarray(queries.T, dtype)
        is_candidate = scores >= -score_bound
        for segments in self._tiers():
            if np.count_nonzero(is_candidate) <= _RESCORED_PER_RESULT * k * len(
                queries
            ):
                break
            for axis, impact, rows in segments:
                scores[rows] += impact * weights[axis]
                residuals[rows, axis] -= impact
            max_error = np.multiply.outer(
                _norm_upper_bounds(residuals),
                query_norms,
                out=np.empty_like(scores),
                casting="unsafe",
            )
            is_candidate = is_candidate & (
                scores + max_error >= _kth_score_lower_bound(scores - max_error, k)
            )
        return is_candidate

    def _tiers(self) -> Iterator[Iterator[tuple[int, int, np.ndarray]]]:
        """Group (axis, impact, rows) segments into power-of-two tiers of decreasing impact magnitude."""
        rows = (
            self.postings[start:end] for start, end in pairwise(self.offsets.tolist())
        )
        segments = zip(self.axes.tolist(), self.impacts.tolist(), rows, strict=True)
        return (
            tier
            for _, tier in groupby(segments, lambda segment: segment[1].bit_length())
        )


def _norm_upper_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return Euclidean norms, slightly inflated so they remain upper bounds despite rounding error."""
    return np.linalg.norm(vectors.astype(np.float64), axis=1) * (1 + 1e-9)


def _kth_score_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each column's k-th highest score by grouping rows and taking the k-th highest group maximum."""
    num_groups = _RESCORED_PER_RESULT * k
    group_maxima = (
        scores[: len(scores) // num_groups * num_groups]
        .reshape(-1, num_groups, scores.shape[1])
        .max(axis=0)
    )
    return np.partition(group_maxima, -k, axis=0)[-k]
