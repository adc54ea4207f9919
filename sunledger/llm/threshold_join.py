"""Exact inner-product search within one block of vectors, using threshold joins with norm bounds.

Based on L2AP (Anastasiu and Karypis, 2014). By Cauchy-Schwarz, the suffixes of two vectors add at
most the product of their norms to the score. The index therefore omits any suffix that cannot
reach the threshold on its own. Partial scores are accumulated over the index, and a pair is pruned
as soon as the suffix norms show that its score cannot fall within range.

Components are integers stored as doubles, and scores are exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from sunledger.llm.words import positions_in_groups

# Interval, in dimensions, at which suffix norms are stored and pairs are pruned.
STEP = 8
# Number of pairs scored per batch.
PAIRS_PER_BATCH = 1 << 19
# Fractions of a score window, measured from its upper bound, searched until it has enough hits.
SEARCH_DEPTHS = (1 / 10, 1 / 5, 1 / 3, 1 / 2, 1)
# Norm bounds are widened by this fraction of the full norm to absorb all rounding error.
_EPSILON = 1e-5


class Vectors(NamedTuple):
    """Dimension-major ``components``, with suffix norms (``tails``) every ``STEP`` dimensions."""

    components: np.ndarray
    tails: np.ndarray
    labels: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> "Vectors":
        """Build from a matrix with one row per vector."""
        components = np.pad(matrix.T, ((0, -matrix.shape[1] % STEP), (0, 0)))
        squared_norms = np.square(components).reshape(-1, STEP, len(matrix)).sum(axis=1)
        suffix_norms = np.sqrt(
            np.pad(squared_norms, ((0, 1), (0, 0)))[::-1].cumsum(axis=0)[::-1]
        )
        return cls(
            np.ascontiguousarray(components),
            suffix_norms + _EPSILON * (suffix_norms[0] + 1),
            labels,
            ids,
        )

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the vectors at ``indices``."""
        return Vectors(*(values[..., indices] for values in self))


class ScoreWindows(NamedTuple):
    """Inclusive score ranges, sorted by the ``query`` they belong to.

    A window flagged ``is_narrow`` is expected to match few rows and is searched in a single pass.
    """

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray
    is_narrow: np.ndarray


class InvertedIndex:
    """Index from each dimension to the rows whose suffix norm there is at least ``min_norm``.

    Postings are grouped by indexed prefix length, so each group's partial scores take a single
    matrix multiplication. Rows whose full norm is below ``min_norm`` are not indexed.
    """

    def __init__(self, rows: Vectors, min_norm: float):
        self.rows = rows
        cutoffs = (rows.tails[:-1] >= min_norm).sum(axis=0)
        self.members = {
            cutoff: np.flatnonzero(cutoffs == cutoff)
            for cutoff in np.unique(cutoffs[cutoffs > 0])
        }
        self.postings = {
            cutoff: rows.components[: cutoff * STEP, members]
            for cutoff, members in self.members.items()
        }

    def join(
        self, queries: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool
    ) -> Iterator[np.ndarray]:
        """Yield ``query, row, score`` arrays with a superset of the pairs in each query's range.

        If ``same_label`` is set, rows must have the query's label and a different id. Otherwise
        they must have a different label.
        """
        for cutoff, members in self.members.items():
            partial_scores = (
                queries.components[: cutoff * STEP].T @ self.postings[cutoff]
            )
            suffix_bound = np.outer(
                queries.tails[cutoff], self.rows.tails[cutoff, members]
            )
            is_candidate = (partial_scores + suffix_bound >= low[:, None]) & (
                partial_scores - suffix_bound <= high[:, None]
            )
            query, member = np.nonzero(is_candidate)
            is_eligible = (
                queries.labels[query] == self.rows.labels[members[member]]
            ) == same_label
            if same_label:
                is_eligible &= queries.ids[query] != self.rows.ids[members[member]]
            query = query[is_eligible]
            member = member[is_eligible]
            row = members[member]
            score = partial_scores[query, member]
            for step in range(cutoff, len(queries.tails) - 1):
                for dim in range(step * STEP, (step + 1) * STEP):
                    score += (
                        queries.components[dim, query] * self.rows.components[dim, row]
                    )
                suffix_bound = (
                    queries.tails[step + 1, query] * self.rows.tails[step + 1, row]
                )
                is_candidate = (score + suffix_bound >= low[query]) & (
                    score - suffix_bound <= high[query]
                )
                query = query[is_candidate]
                row = row[is_candidate]
                score = score[is_candidate]
            yield self._exact(queries, query, row, score)

    def _exact(
        self, queries: Vectors, query: np.ndarray, row: np.ndarray, score: np.ndarray
    ) -> np.ndarray:
        """Recompute scores that may have lost precision, dropping any that overflow int64."""
        is_exact = queries.tails[0, query] * self.rows.tails[0, row] < 2**53
        int_scores = np.where(is_exact, score, 0).astype(np.int64)
        for idx in np.flatnonzero(~is_exact):
            pairs = zip(
                queries.components[:, query[idx]], self.rows.components[:, row[idx]]
            )
            exact_score = sum(int(x) * int(y) for x, y in pairs)
            if -(2**63) <= exact_score < 2**63:
                int_scores[idx], is_exact[idx] = exact_score, True
        return np.stack([query, row, int_scores])[:, is_exact]


def search_windows(
    queries: Vectors, windows: ScoreWindows, rows: Vectors, k: int, same_label: bool
) -> Iterator[np.ndarray]:
    """Yield ``window, id, score`` arrays of each window's top ``k`` rows; ties favor smaller ids.

    Each window's threshold starts near its upper bound and is lowered until the window has ``k``
    hits or the threshold reaches its lower bound. Windows of the same query share one join.
    """
    max_score = queries.tails[0, windows.query] * rows.tails[0].max()
    upper = np.minimum(windows.high, max_score)
    lower = np.maximum(windows.low, -max_score)
    is_active = lower <= upper
    for depth in SEARCH_DEPTHS:
        if not is_active.any():
            return
        is_last_pass = windows.is_narrow | (depth == 1)
        threshold = np.where(is_last_pass, lower, upper - depth * (upper - lower))
        low, high = np.full((2, len(queries.labels)), [[np.inf], [-np.inf]])
        np.minimum.at(low, windows.query[is_active], threshold[is_active])
        np.maximum.at(high, windows.query[is_active], upper[is_active])
        index = InvertedIndex(rows, (low / queries.tails[0]).min())
        active_queries = np.flatnonzero(low < np.inf)
        batch_size = max(PAIRS_PER_BATCH // len(rows.ids), 1)
        for batch in np.split(
            active_queries, range(batch_size, len(active_queries), batch_size)
        ):
            candidates = index.join(
                queries.take(batch), low[batch], high[batch], same_label
            )
            query, row, score = np.hstack([np.zeros((3, 0), np.int64), *candidates])
            hits = _match_hits_to_windows(windows, batch[query], rows.ids[row], score)
            window, _, score = hits
            hits = _top_k_hits(
                hits[:, is_active[window] & (score >= threshold[window])], k
            )
            window_indices, counts = np.unique(hits[0], return_counts=True)
            is_active[window_indices[counts == k]] = False
            yield hits[:, is_last_pass[hits[0]] | ~is_active[hits[0]]]
        is_active &= ~is_last_pass


def _match_hits_to_windows(
    windows: ScoreWindows, query: np.ndarray, ids: np.ndarray, score: np.ndarray
) -> np.ndarray:
    first_window = windows.query.searchsorted(query)
    counts = windows.query.searchsorted(query, side="right") - first_window
    hits = np.repeat(np.stack([first_window, ids, score]), counts, axis=1)
    hits[0] += positions_in_groups(counts)
    window, _, score = hits
    return hits[:, (windows.low[window] <= score) & (score <= windows.high[window])]


def _top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    window, ids, score = hits
    sort_order = np.lexsort((ids, ~score, window))
    return hits[
        :, sort_order[positions_in_groups(np.unique(window, return_counts=True)[1]) < k]
    ]
