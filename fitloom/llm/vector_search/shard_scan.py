"""Score a shard's probes against the vectors in their requested leaves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fitloom.llm.vector_search.index import as_matrix

HITS_SCHEMA = "query_id long, id long, leaf int, score double"

_SCORE_CELLS = 2**22
_HITS_ARROW_SCHEMA = pa.schema(
    {"query_id": "int64", "id": "int64", "leaf": "int32", "score": "double"}
)


def scan_shard(probes: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows from each probe's leaves, excluding the query's own id."""
    if not len(probes) or not len(rows):
        return _HITS_ARROW_SCHEMA.empty_table()
    shard = _Shard(rows, k)
    batches = probes.combine_chunks().to_batches(max(1, _SCORE_CELLS // len(shard.ids)))
    return pa.concat_tables(map(shard.best, batches))


class _Shard:
    """A shard's candidate rows for top-``k`` search, sorted by leaf."""

    def __init__(self, rows: pa.Table, k: int):
        ids = rows["id"].to_numpy()
        leaves = rows["leaf"].to_numpy()
        vectors = as_matrix(rows["vector"].combine_chunks())
        # Duplicate vectors tie on score, so keep their k + 1 smallest ids (one may be the query's).
        _, groups = np.unique(
            vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
        )
        pairs, indices = np.unique(
            np.stack([groups, ids], axis=1), axis=0, return_index=True
        )
        indices = indices[_positions_within_groups(pairs[:, 0]) <= k]
        indices = indices[np.argsort(leaves[indices], kind="stable")]
        self.k = k
        self.ids = ids[indices]
        self.leaves = leaves[indices]
        self.vectors = vectors[indices]
        self.rounding = (
            4e-16 * vectors.shape[1] * np.linalg.norm(self.vectors, axis=1).max()
        )

    def best(self, probes: pa.RecordBatch) -> pa.Table:
        """Return the top ``k`` hits for each probe.

        Candidates are selected by matrix multiplication, then rescored with a fixed summation
        order so that floating-point rounding does not break ties.
        """
        query_ids = probes["query_id"].to_numpy()
        queries = as_matrix(probes["query"])
        approx_scores, is_visited = self._rough_scores(queries, probes["leaves"])
        is_visited &= query_ids[:, None] != self.ids
        approx_scores[~is_visited] = -np.inf
        kth = max(len(self.ids) - self.k, 0)
        cutoff = np.partition(approx_scores, kth)[
            :, kth
        ] - self.rounding * np.linalg.norm(queries, axis=1)
        query_idx, row_idx = np.nonzero(is_visited & ~(approx_scores < cutoff[:, None]))

        scores = np.zeros(len(row_idx))
        for query_values, row_values in zip(queries.T, self.vectors.T):
            scores += query_values[query_idx] * row_values[row_idx]
        order = np.lexsort((self.ids[row_idx], -scores, query_idx))
        order = order[_positions_within_groups(query_idx[order]) < self.k]
        columns = [
            query_ids[query_idx],
            self.ids[row_idx],
            self.leaves[row_idx],
            scores,
        ]
        return pa.table(
            [values[order] for values in columns], schema=_HITS_ARROW_SCHEMA
        )

    def _rough_scores(
        self, queries: np.ndarray, probe_leaves: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate scores and a mask of the (query, row) pairs that were scored.

        Uses one matrix multiplication per leaf, restricted to the queries that visit it.
        """
        scores = np.empty((len(queries), len(self.ids)))
        is_visited = np.zeros(scores.shape, bool)
        leaves = probe_leaves.flatten().to_numpy()
        order = np.argsort(leaves, kind="stable")
        query_idx = np.repeat(np.arange(len(queries)), probe_leaves.value_lengths())[
            order
        ]
        unique_leaves, offsets = np.unique(leaves[order], return_index=True)
        for leaf, leaf_query_idx in zip(
            unique_leaves, np.split(query_idx, offsets[1:])
        ):
            rows = slice(*np.searchsorted(self.leaves, [leaf, leaf + 1]))
            scores[leaf_query_idx, rows] = (
                queries[leaf_query_idx] @ self.vectors[rows].T
            )
            is_visited[leaf_query_idx, rows] = True
        return scores, is_visited


def _positions_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``groups`` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)
