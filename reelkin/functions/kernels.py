"""NumPy kernels that run inside tasks, for operations with no vectorised Spark equivalent.

This module is pickled by value, so executors need NumPy and Arrow installed but not this package.
It must not import the rest of the package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of elements processed at a time, regardless of the Arrow batch size.
_ELEMENTS_PER_BATCH = 2_000_000

_QUERIES_PER_BATCH = 512
_VECTORS_PER_BATCH = 512
_SCORE_DECIMALS = 9
SCORE_TOLERANCE = 10.0**-_SCORE_DECIMALS


def _positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class SparseCentres:
    """Sparse cluster centroids from ``(cluster_id, item_id, weight)`` rows, indexed by item."""

    def __init__(self, coordinates: pa.Table):
        coordinates = coordinates.sort_by("item_id")
        self.items = coordinates["item_id"].to_numpy()
        self.weights = coordinates["weight"].to_numpy()
        self.ids, self.owners = np.unique(
            coordinates["cluster_id"], return_inverse=True
        )
        self.norms = np.bincount(self.owners, self.weights**2)

    def nearest(self, items: pa.ListArray, counts: pa.ListArray) -> pa.StructArray:
        """Return ``(cluster_id, sq_distance)`` of each vector's nearest centroid.

        Distances are compared at 6 decimals, with ties broken by lowest cluster id.
        """
        cumulative_cost = np.cumsum(items.value_lengths(), dtype=np.int64) * len(
            self.ids
        )
        _, starts = np.unique(cumulative_cost // _ELEMENTS_PER_BATCH, return_index=True)
        batches = zip(starts, [*starts[1:], len(items)])
        return pa.concat_arrays(
            [self._nearest(items[a:b], counts[a:b]) for a, b in batches]
        )

    def _nearest(self, items: pa.ListArray, counts: pa.ListArray) -> pa.StructArray:
        n, k = len(items), len(self.ids)
        rows = np.repeat(np.arange(n), items.value_lengths())
        item_ids = items.flatten().to_numpy()
        values = counts.flatten().to_numpy()
        match_starts = np.searchsorted(self.items, item_ids)
        match_counts = np.searchsorted(self.items, item_ids, "right") - match_starts
        idx = np.repeat(match_starts, match_counts) + _positions_in_runs(match_counts)
        products = np.repeat(values, match_counts) * self.weights[idx]
        dots = np.bincount(
            np.repeat(rows * k, match_counts) + self.owners[idx], products, n * k
        )

        partial_distances = self.norms - 2 * dots.reshape(n, k)
        nearest_idx = np.rint(partial_distances * 1e6).argmin(axis=1)
        distances = partial_distances[np.arange(n), nearest_idx] + np.bincount(
            rows, values**2, n
        )
        arrays = [self.ids[nearest_idx], distances]
        return pa.StructArray.from_arrays(arrays, ["cluster_id", "sq_distance"])

    def totals(self, items: pa.ListArray, counts: pa.ListArray) -> pa.Table:
        """Sum the vectors by nearest centroid into ``(cluster_id, item_id, total, members)``.

        Each user is counted once in ``members``, on the row of their first item.
        """
        lengths = items.value_lengths().to_numpy()
        data = {
            "cluster_id": self.nearest(items, counts)
            .field(0)
            .to_numpy()
            .repeat(lengths),
            "item_id": items.flatten(),
            "total": counts.flatten(),
            "members": (_positions_in_runs(lengths) == 0).astype(np.int64),
        }
        groups = pa.table(data).group_by(["cluster_id", "item_id"], use_threads=False)
        return groups.aggregate([("total", "sum"), ("members", "sum")]).rename_columns(
            list(data)
        )


def _as_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(len(table), -1)


def _get_skipped_pairs(queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Explode the optional ``skipped`` list column into arrays of row indices and item ids."""
    if "skipped" not in queries.column_names:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    lists = queries["skipped"].combine_chunks()
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths()),
        lists.flatten().to_numpy(),
    )


class DenseVectors:
    """A maximum inner product search index over ``(item_id, vector)`` rows.

    Learned vectors mostly point in the same direction, so each is decomposed into its projection
    onto the mean direction and an orthogonal residual. The dot product of two residuals is at most
    the product of their norms. Items with similar projections and residual norms form a block, and
    a query prunes the blocks whose upper bound is below its score threshold.
    """

    def __init__(self, movies: pa.Table):
        vectors = _as_matrix(movies)
        ids = movies["item_id"].to_numpy()
        mean = vectors.mean(axis=0)
        self.direction = mean / (np.linalg.norm(mean) or 1)
        proj, resid = self._take_apart(vectors)
        splits_per_axis = int(np.sqrt(len(ids) / _VECTORS_PER_BATCH)) + 1
        blocks = [
            block
            for band in np.array_split(np.argsort(proj), splits_per_axis)
            for block in np.array_split(band[np.argsort(resid[band])], splits_per_axis)
        ]
        self.blocks = [(ids[block], vectors[block]) for block in blocks]
        self.extents = np.array(
            [(proj[b].min(), proj[b].max(), resid[b].max()) for b in blocks]
        )

    def _take_apart(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        proj = vectors @ self.direction
        return proj, np.linalg.norm(vectors - np.outer(proj, self.direction), axis=1)

    def search(self, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the top-k items for each ``(query_id, vector, wanted, bar)`` row.

        ``wanted`` is k and ``bar`` is the minimum score. Items in a query's optional ``skipped``
        list column are excluded.
        """
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            yield self._search(queries.slice(start, _QUERIES_PER_BATCH))

    def _search(self, queries: pa.Table) -> pa.RecordBatch:
        vectors = _as_matrix(queries)
        proj, resid = self._take_apart(vectors)
        min_proj, max_proj, max_resid = self.extents.T[:, :, None]
        upper_bounds = np.maximum(min_proj * proj, max_proj * proj) + max_resid * resid
        k, (skipped_rows, skipped_ids) = queries[
            "wanted"
        ].to_numpy(), _get_skipped_pairs(queries)
        skipped_counts = np.bincount(skipped_rows, minlength=len(queries))
        top_k = _TopKPerRow(k + skipped_counts, queries["bar"].to_numpy())
        for block_idx in np.argsort(-upper_bounds.sum(axis=1)):
            if len(rows := np.flatnonzero(upper_bounds[block_idx] >= top_k.bars)):
                ids, item_vectors = self.blocks[block_idx]
                top_k.offer(rows, ids, vectors[rows] @ item_vectors.T)
        rows, ids, scores = top_k.prune()
        _, item_codes = np.unique(
            np.concatenate([ids, skipped_ids]), return_inverse=True
        )
        pair_keys = item_codes * len(queries) + np.concatenate([rows, skipped_rows])
        keep_idx = np.flatnonzero(
            ~np.isin(*np.split(pair_keys, [len(ids)]), assume_unique=True)
        )
        keep_idx = keep_idx[
            _positions_in_runs(np.bincount(rows[keep_idx])) < k[rows[keep_idx]]
        ]
        arrays = [
            queries["query_id"].to_numpy()[rows[keep_idx]],
            ids[keep_idx],
            scores[keep_idx],
        ]
        return pa.record_batch(arrays, ["query_id", "item_id", "score"])


class _TopKPerRow:
    """Tracks each row's top ``wanted`` scores; ``bars`` holds the thresholds for new candidates."""

    def __init__(self, wanted: np.ndarray, thresholds: np.ndarray):
        self.wanted = wanted
        self.bars = thresholds - SCORE_TOLERANCE
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._unpruned = 0

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        needs_threshold = np.isinf(self.bars[rows]) & (self.wanted[rows] <= len(ids))
        ordered = np.sort(scores[needs_threshold], axis=1)
        kth_scores = ordered[
            np.arange(len(ordered)), -self.wanted[rows[needs_threshold]]
        ]
        self.bars[rows[needs_threshold]] = kth_scores - SCORE_TOLERANCE

        candidate_idx = np.flatnonzero(scores >= self.bars[rows, None])
        i, j = np.divmod(candidate_idx, len(ids))
        self._found.append(
            (rows[i], ids[j], scores.flat[candidate_idx].round(_SCORE_DECIMALS))
        )
        self._unpruned += len(candidate_idx)
        if self._unpruned > 2 * self.wanted.sum():
            self.prune()

    def prune(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep each row's top k, raise the thresholds, and return rows, ids and scores."""
        rows, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((ids, -scores, rows))
        remaining_slots = self.wanted[rows[order]] - _positions_in_runs(
            np.bincount(rows)
        )
        kth_idx = order[remaining_slots == 1]
        keep_idx = order[remaining_slots >= 1]
        self.bars[rows[kth_idx]] = scores[kth_idx] - SCORE_TOLERANCE
        self._found, self._unpruned = [
            (rows[keep_idx], ids[keep_idx], scores[keep_idx])
        ], 0
        return self._found[0]


def join_up(edges: pa.Table) -> pa.Table:
    """Find the connected components of a small graph using union-find.

    Return ``(node_id, parent_id)``, where the parent is the lowest id in the node's component.
    """
    nodes, endpoints = np.unique(
        [edges["node_id"], edges["other_id"]], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    return pa.table({"node_id": nodes, "parent_id": nodes[parents]})
