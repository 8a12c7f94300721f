"""Task-local candidate retrieval for top-k inner product search over an item catalog."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SCORES_PER_BATCH = 1 << 20
# Well above the floating-point error of a matrix product, relative to the vector norms.
_TOLERANCE = 1e-12


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


class ExactSearch:
    """Brute-force search that scores the whole catalog with one matrix product."""

    IS_EXACT = True

    def __init__(self, items: np.ndarray):
        self.items = items
        self.batch_rows = max(1, _SCORES_PER_BATCH // len(items))
        self._longest = np.linalg.norm(items, axis=1).max()

    def shortlist(
        self, queries: np.ndarray, top_k: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and item indices for each query's ``top_k`` items, including near ties."""
        scores = queries @ self.items.T
        top_scores = np.sort(
            np.partition(scores, -top_k.max(), axis=1)[:, -top_k.max() :], axis=1
        )
        threshold = top_scores[np.arange(len(queries)), -top_k] - self._slack(queries)
        return np.divmod(np.flatnonzero(scores >= threshold[:, None]), len(self.items))

    def _slack(self, queries: np.ndarray) -> np.ndarray:
        return _TOLERANCE * self._longest * np.linalg.norm(queries, axis=1)


class CellSearch(ExactSearch):
    """Approximate search that probes a subset of the catalog's cells and may miss a few top items.

    An item's score is bounded above by its cell centroid's score plus the cell radius times the
    query norm. Few items approach that bound, so only a fraction of the radius is used.
    """

    IS_EXACT = False
    CELL_SIZE = 32
    RADIUS_SHARE = 0.7
    FIRST_CELLS = 3

    def __init__(self, items: np.ndarray):
        super().__init__(items)
        self._cells = self._split(np.arange(len(items)))
        self._centers = np.array([items[cell].mean(axis=0) for cell in self._cells])
        offsets = (
            items[cell] - center for cell, center in zip(self._cells, self._centers)
        )
        self._radii = np.array(
            [np.linalg.norm(offset, axis=1).max() for offset in offsets]
        )
        scores_per_query = len(self._cells) + self.FIRST_CELLS * self.CELL_SIZE
        self.batch_rows = max(1, _SCORES_PER_BATCH // scores_per_query)

    def shortlist(
        self, queries: np.ndarray, top_k: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Probe the top cells to set a score threshold, then only cells whose bound exceeds it."""
        max_k = top_k.max()
        n_probes = max(self.FIRST_CELLS, -(-max_k // min(map(len, self._cells))))
        if n_probes >= len(self._cells):
            return super().shortlist(queries, top_k)
        margins = self.RADIUS_SHARE * np.outer(
            self._radii, np.linalg.norm(queries, axis=1)
        )
        bounds = self._centers @ queries.T + margins
        all_query_idx = np.arange(len(queries))
        top_cells = []
        for _ in range(n_probes):
            top_cells.append(bounds.argmax(axis=0))
            bounds[top_cells[-1], all_query_idx] = -np.inf
        top_cells = np.stack(top_cells, axis=1).ravel()

        probe_scores = np.full((len(top_cells), self.CELL_SIZE), -np.inf)
        cell_items = np.zeros((len(self._cells), self.CELL_SIZE), np.int64)
        for cell_idx, cell in enumerate(self._cells):
            probes = np.flatnonzero(top_cells == cell_idx)
            probe_scores[probes, : len(cell)] = (
                queries[probes // n_probes] @ self.items[cell].T
            )
            cell_items[cell_idx, : len(cell)] = cell
        scores = probe_scores.reshape(len(queries), -1)
        threshold = np.partition(scores, -max_k, axis=1)[:, -max_k] - self._slack(
            queries
        )
        probe_idx, offset = np.divmod(
            np.flatnonzero(scores >= threshold[:, None]), self.CELL_SIZE
        )

        candidates = [(probe_idx // n_probes, cell_items[top_cells[probe_idx], offset])]
        for cell, cell_bounds in zip(self._cells, bounds):
            active_idx = np.flatnonzero(cell_bounds > threshold)
            is_candidate = (
                queries[active_idx] @ self.items[cell].T >= threshold[active_idx, None]
            )
            row, offset = np.divmod(np.flatnonzero(is_candidate), len(cell))
            candidates.append((active_idx[row], cell[offset]))
        query_idx, item_idx = (np.concatenate(part) for part in zip(*candidates))
        return query_idx, item_idx

    def _split(self, indices: np.ndarray) -> list[np.ndarray]:
        """Recursively bisect items along their principal axis into cells of up to ``CELL_SIZE``."""
        if len(indices) <= self.CELL_SIZE:
            return [indices]
        centered = self.items[indices] - self.items[indices].mean(axis=0)
        axis = np.linalg.eigh(centered.T @ centered)[1][:, -1]
        low, high = np.array_split(
            indices[np.argsort(centered @ axis, kind="stable")], 2
        )
        return self._split(low) + self._split(high)
