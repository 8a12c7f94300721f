"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Mapping

import numpy as np

BLOCK_ROWS = 128

# Round similarities so that equal scores tie regardless of floating-point summation order.
_DECIMALS = 12


class BlockMaxIndex:
    """Per-term posting lists split into blocks of rows, with the maximum weight of each block.

    ``postings`` holds three arrays of equal length: ``term``, ``row`` and a positive ``weight``.
    Upper bounds are tightest when similar rows have nearby ids.
    """

    def __init__(
        self, postings: Mapping[str, np.ndarray], block_rows: int = BLOCK_ROWS
    ):
        order = np.lexsort((postings["row"], postings["term"]))
        blocks, self._places = np.divmod(postings["row"][order], block_rows)
        self._weights = postings["weight"][order]
        self._block_rows = block_rows
        self._n_blocks = int(blocks.max(initial=0)) + 1
        # A run is the postings of one term in one block.
        run_keys = postings["term"][order].astype(np.int64) * self._n_blocks + blocks
        self._runs, run_starts = np.unique(run_keys, return_index=True)
        self._maxima = np.maximum.reduceat(self._weights, run_starts)
        self._limits = np.append(run_starts, len(run_keys))
        self.blocks_scored = 0

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int, without: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive dot product, and their scores.

        Ties are broken by lowest row id, and row ``without`` is excluded. Blocks are scored in
        descending order of upper bound, stopping once none can beat the k-th best result.
        """
        run_indices, query_weights = self._runs_of(terms, weights)
        run_blocks = self._runs[run_indices] % self._n_blocks
        upper_bounds = np.bincount(
            run_blocks, query_weights * self._maxima[run_indices]
        ).round(_DECIMALS)
        rows, scores = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]:
            first_row = block * self._block_rows
            if len(rows) == k and (-upper_bounds[block], first_row) > (
                -scores[-1],
                rows[-1],
            ):
                break
            in_block = run_blocks == block
            block_scores = self._score(run_indices[in_block], query_weights[in_block])
            candidates = np.flatnonzero(block_scores)
            candidates = candidates[candidates + first_row != without]
            rows = np.concatenate([rows, candidates + first_row])
            scores = np.concatenate([scores, block_scores[candidates]])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
        return rows, scores

    def _runs_of(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all runs for ``terms`` and the query weight of each run's term."""
        first_keys = terms.astype(np.int64) * self._n_blocks
        starts, ends = self._runs.searchsorted(
            [first_keys, first_keys + self._n_blocks]
        )
        counts = ends - starts
        return np.arange(counts.sum()) + (ends - counts.cumsum()).repeat(
            counts
        ), weights.repeat(counts)

    def _score(self, run_indices: np.ndarray, query_weights: np.ndarray) -> np.ndarray:
        self.blocks_scored += 1
        scores = np.zeros(self._block_rows)
        for start, end, query_weight in zip(
            self._limits[run_indices], self._limits[run_indices + 1], query_weights
        ):
            scores[self._places[start:end]] += query_weight * self._weights[start:end]
        return scores.round(_DECIMALS)
