"""NumPy routines for multiplying sparse matrix blocks within a single task.

The task's ``own`` block is multiplied by each ``other`` block in turn, joining the column ids of
``own`` to the row ids of ``other``. Like ``kernels``, this module is pickled by value and must not
import the rest of the package.
"""

import io
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a batch's arrays to fit in the CPU cache.
_TERMS_PER_BATCH = 60_000

# Sorted id arrays. Delta-encoded because the more blocks there are, the more repeat the same id.
_DELTA_ENCODED_KEYS = {"rows", "columns", "movies"}


def _delta_encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the id deltas in a compact dtype, plus the indices and values of any that overflow."""
    deltas = np.diff(ids, prepend=0).view(np.uint64)

    def find_overflows(dtype: type) -> np.ndarray:
        return np.flatnonzero(deltas > np.iinfo(dtype).max)

    def encoded_size(dtype: type) -> int:
        return dtype().itemsize * len(deltas) + 16 * len(find_overflows(dtype))

    dtype = min((np.uint8, np.uint16, np.uint32, np.uint64), key=encoded_size)
    overflow_idx = find_overflows(dtype)
    return deltas.astype(dtype), np.array(
        [overflow_idx, deltas[overflow_idx].view(np.int64)]
    )


def _delta_decode(deltas: np.ndarray, overflows: np.ndarray) -> np.ndarray:
    deltas = deltas.astype(np.int64)
    deltas[overflows[0]] = overflows[1]
    return np.cumsum(deltas, out=deltas)


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    for name in sorted(_DELTA_ENCODED_KEYS & arrays.keys()):
        arrays[name], arrays[f"wide_{name}"] = _delta_encode(arrays[name])
    np.savez(buffer := io.BytesIO(), **arrays)
    return buffer.getvalue()


def deserialize_arrays(payload: bytes) -> dict[str, np.ndarray]:
    arrays = dict(np.load(io.BytesIO(payload)))
    for name in _DELTA_ENCODED_KEYS & arrays.keys():
        arrays[name] = _delta_decode(arrays[name], arrays.pop(f"wide_{name}"))
    return arrays


def _downcast_unsigned(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _downcast_signed(values: np.ndarray) -> np.ndarray:
    """Downcast the values to a small signed integer dtype if the cast is lossless."""
    dtype = np.min_scalar_type(-1 - int(np.abs(values).max(initial=0)))
    return (
        downcast if np.array_equal(downcast := values.astype(dtype), values) else values
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(sorted_values))


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative keys and return them with their original indices.

    The indices are packed into the keys' low bits when they fit, since a plain sort is fastest.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def build_block_arrays(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the arrays backing a ``Block`` from cells in coordinate (COO) format."""
    rows, row_idx, lengths = np.unique(rows, return_inverse=True, return_counts=True)
    columns, col_idx = np.unique(columns, return_inverse=True)
    _, order = _sort_with_indices(row_idx * len(columns) + col_idx)
    levels = np.unique(values)
    codes = levels.searchsorted(values[order])
    int_arrays = {"lengths": lengths, "across": col_idx[order], "codes": codes}
    downcast = {name: _downcast_unsigned(array) for name, array in int_arrays.items()}
    return {"rows": rows, "columns": columns, "levels": levels, **downcast}


class Block:
    """A sparse matrix block with its cells in row-major order.

    ``down`` and ``across`` hold each cell's index into the sorted row and column ids respectively.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.rows = arrays["rows"]
        self.columns = arrays["columns"]
        self.lengths = arrays["lengths"].astype(np.int64)
        self.across = arrays["across"]

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    @cached_property
    def down(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows), dtype=np.int32), self.lengths)

    @cached_property
    def values(self) -> np.ndarray:
        return self.arrays["levels"][self.arrays["codes"]]

    def values_at(self, cells: np.ndarray) -> np.ndarray:
        """Return the ``values`` at the given cell indices without decoding the rest."""
        return self.arrays["levels"].take(self.arrays["codes"].take(cells))

    def links(self, other: "Block") -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each column's matching row in ``other``, or zeros."""
        columns, rows = _intersect_indices(self.columns, other.rows)
        starts, lengths = np.zeros((2, len(self.columns)), np.int64)
        starts[columns], lengths[columns] = other.starts[rows], other.lengths[rows]
        return starts, lengths

    def terms(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(row, own cell, other cell)`` per product term, in batches of complete rows."""
        matched = np.flatnonzero((lengths > 0)[self.across])
        if not len(matched):
            return
        counts, (row_starts, _) = lengths[self.across[matched]], _find_runs(
            self.down[matched]
        )
        batch_starts, _ = _find_runs(
            np.cumsum(np.add.reduceat(counts, row_starts)) // _TERMS_PER_BATCH
        )
        split_points = row_starts[batch_starts[1:]]
        for cells, count in zip(
            np.split(matched, split_points), np.split(counts, split_points)
        ):
            rows = self.down[cells].astype(np.int64).repeat(count)
            yield rows, cells.repeat(count), _concat_ranges(
                starts[self.across[cells]], count
            )


def _intersect_indices(
    ids: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices, in each of two sorted arrays, of the ids present in both."""
    idx = np.minimum(ids.searchsorted(others), len(ids) - 1)
    matched = np.flatnonzero(ids[idx] == others) if len(ids) else idx[:0]
    return idx[matched], matched


def _first_k_per_group(
    groups: np.ndarray, k: int, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the indices of each group's first ``k`` entries, sorted by group and ``sort_keys``."""
    order = np.lexsort((*reversed(sort_keys), groups))
    group_starts, lengths = _find_runs(groups[order])
    return order[_concat_ranges(group_starts, np.minimum(lengths, k))]


def _smallest_k_per_row(rows: np.ndarray, distances: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest distances per run of ``rows``, earliest on ties."""
    if not len(rows):
        return rows
    row_starts, lengths = _find_runs(rows)
    approx_keys = (rows - rows[0]) * (np.ptp(distances) + 1) + (
        distances - distances.min()
    )
    cutoffs = np.sort(approx_keys)[row_starts + np.minimum(lengths, k) - 1]
    candidates = np.flatnonzero(approx_keys <= cutoffs.repeat(lengths))
    return candidates[_first_k_per_group(rows[candidates], k, distances[candidates])]


class _TopKNeighbors:
    """Track each row's ``k`` nearest neighbors as ``(rows, ids, distances, ...)``.

    Ties are broken by lowest id.
    """

    def __init__(self, n_rows: int, k: int):
        self.k = k
        self.bars = np.full(n_rows, np.inf)
        self.found = []

    def promising(self, rows: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return the indices of possible top-``k`` entries. Input must be sorted by row and id."""
        candidates = np.flatnonzero(distances <= self.bars[rows])
        return candidates[
            _smallest_k_per_row(rows[candidates], distances[candidates], self.k)
        ]

    def add(self, entries: list[tuple[np.ndarray, ...]]) -> None:
        if not entries:
            return
        rows, ids, distances, *_ = fields = list(
            map(np.concatenate, zip(*self.found, *entries))
        )
        top_idx = _first_k_per_group(rows, self.k, distances, ids)
        row_starts, lengths = _find_runs(rows[top_idx])
        kth_idx = top_idx[row_starts[lengths == self.k] + self.k - 1]
        self.bars[rows[kth_idx]] = distances[kth_idx]
        self.found = [tuple(field[top_idx] for field in fields)]


def _norms(vector_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.sqrt(np.bincount(vector_idx, values**2))


def with_column_norms(arrays: dict) -> dict:
    """Add the L2 norms that ``highest_cosines`` needs to a block of complete movie columns."""
    block = Block(arrays)
    return arrays | {"norms": _norms(block.across, block.values)}


def highest_cosines(
    own: Block, others: Iterable[dict], k: int, decimals: int
) -> Iterator[list]:
    """Yield ``(id, other id, shared columns, cosine)`` for each row's top ``k`` rounded cosines."""
    top_k = _TopKNeighbors(len(own.rows), k)
    x = own.values / _norms(own.down, own.values)[own.down]
    for other in map(Block, others):
        norms, entries = other.arrays["norms"], []
        for rows, cells, other_cells in own.terms(*own.links(other)):
            col_idx = other.across[other_cells]
            keys, order = _sort_with_indices(rows * len(other.columns) + col_idx)
            pair_starts, common = _find_runs(keys)
            y = other.values_at(other_cells) / norms.take(col_idx)
            cosines = np.add.reduceat((x[cells] * y)[order], pair_starts)
            rows = rows[pair_starts]
            ids = other.columns[keys[pair_starts] - rows * len(other.columns)]
            distances = -np.floor(cosines * 10.0**decimals + 0.5)
            distances[ids == own.rows[rows]] = np.nan
            candidates = top_k.promising(rows, distances)
            entries.append(
                tuple(
                    field[candidates]
                    for field in (rows, ids, distances, common, cosines)
                )
            )
        top_k.add(entries)
    for rows, ids, _, common, cosines in top_k.found:
        yield [own.rows[rows], ids, common, cosines]


def unshared(
    size: np.ndarray, other_size: np.ndarray, common: np.ndarray
) -> np.ndarray:
    return size + other_size - 2.0 * common


def minus_jaccard(
    size: np.ndarray, other_size: np.ndarray, common: np.ndarray
) -> np.ndarray:
    return -common / (size + other_size - common)


def few_of_equal_columns(
    rows: np.ndarray, columns: np.ndarray, _, k: int
) -> np.ndarray:
    """Return a cell mask keeping the ``k`` lowest column ids among columns with the same rows."""
    (row_ids, row_idx), (col_ids, col_idx) = (
        np.unique(ids, return_inverse=True) for ids in (rows, columns)
    )
    fingerprints = np.zeros(len(col_ids), np.uint64)
    np.add.at(
        fingerprints, col_idx, np.random.PCG64(0).random_raw(len(row_ids))[row_idx]
    )
    column_mask = np.zeros(len(col_ids), bool)
    column_mask[_first_k_per_group(fingerprints, k)] = True
    return column_mask[col_idx]


def _build_frequent_column_bitsets(
    own: Block, other: Block, starts: np.ndarray, lengths: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the columns that are cheaper to compare as bitsets, and the bitsets of both sides."""
    term_counts = np.bincount(own.across, minlength=len(lengths)) * lengths
    frequent = np.argpartition(-term_counts, min(64, len(term_counts) - 1))[:64]
    frequent = frequent[np.argsort(-term_counts[frequent])]
    bits, own_bits, other_bits = (
        np.zeros(len(ids), np.uint64) for ids in (term_counts, own.rows, other.columns)
    )
    bits[frequent] = 1 << np.arange(len(frequent), dtype=np.uint64)
    cells = np.flatnonzero((bits > 0)[own.across])
    np.add.at(own_bits, own.down[cells], bits[own.across[cells]])
    other_idx = other.across[_concat_ranges(starts[frequent], lengths[frequent])]
    np.add.at(other_bits, other_idx, bits[frequent].repeat(lengths[frequent]))
    n_sizes = np.count_nonzero(np.bincount(own.lengths))

    def truncate_bitsets(n_bits: int) -> tuple[np.ndarray, np.ndarray]:
        return own_bits & np.uint64(2**n_bits - 1), other_bits & np.uint64(
            2**n_bits - 1
        )

    def estimate_cost(n_bits: int) -> int:
        n_own, n_other = (
            len(_find_runs(np.sort(side))[0]) for side in truncate_bitsets(n_bits)
        )
        n_comparisons = min(len(own_bits), n_own * n_sizes) * min(
            len(other_bits), n_other * k
        )
        return n_comparisons - term_counts[frequent[:n_bits]].sum()

    n_bits = min((0, 4, 8, 16, 32, 64), key=estimate_cost)
    return frequent[:n_bits], *truncate_bitsets(n_bits)


def _find_nearest_by_bitset(
    own_bits: np.ndarray,
    sizes: np.ndarray,
    other_bits: np.ndarray,
    other_sizes: np.ndarray,
    gap,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each set with its ``k`` nearest neighbors, counting only the overlap of their bitsets.

    Queries are deduplicated by bitset and size. Among candidates with the same bitset, only the
    ``k`` smallest sets can be nearest.
    """
    groups = np.unique(own_bits, return_inverse=True)[1] * (sizes.max() + 1) + sizes
    _, queries, groups = np.unique(groups, return_index=True, return_inverse=True)
    candidates = np.sort(_first_k_per_group(other_bits, k, other_sizes))
    nearest = []
    batch_size = max(1, _TERMS_PER_BATCH // len(candidates))
    for batch in np.split(queries, range(batch_size, len(queries), batch_size)):
        common = np.bitwise_count(
            own_bits[batch, None] & other_bits[candidates]
        ).astype(np.int64)
        distances = gap(sizes[batch, None], other_sizes[candidates], common).ravel()
        top_idx = _smallest_k_per_row(
            np.arange(len(batch)).repeat(len(candidates)), distances, k
        )
        nearest.append(candidates[top_idx % len(candidates)].reshape(len(batch), -1))
    nearest = np.concatenate(nearest)[groups]
    return np.arange(len(own_bits)).repeat(nearest.shape[1]), nearest.ravel()


def _find_nearest_in_block(
    own: Block, other: Block, top_k: _TopKNeighbors, gap: Callable
) -> list[np.ndarray]:
    starts, lengths = own.links(other)
    frequent, own_bits, other_bits = _build_frequent_column_bitsets(
        own, other, starts, lengths, top_k.k + 1
    )
    lengths[frequent], sizes, shift = (
        0,
        np.bincount(other.across),
        len(other.columns).bit_length(),
    )
    self_idx = np.full(len(own.rows), -1)
    np.put(self_idx, *_intersect_indices(own.rows, other.columns))

    def score_pairs(
        rows: np.ndarray, col_idx: np.ndarray, common: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        common = common + np.bitwise_count(own_bits[rows] & other_bits[col_idx])
        distances = gap(own.lengths[rows], sizes[col_idx], common)
        distances[col_idx == self_idx[rows]] = np.nan
        return rows, col_idx, distances, common

    entries = []
    for rows, _, other_cells in own.terms(starts, lengths):
        keys = (rows - rows[0]) << shift | other.across[other_cells]
        keys = np.sort(keys.astype(np.int32) if keys.max() < 2**31 else keys)
        pair_starts, common = _find_runs(keys)
        keys = keys[pair_starts].astype(np.int64)
        scored = score_pairs(
            (keys >> shift) + rows[0], keys & ((1 << shift) - 1), common
        )
        candidates = top_k.promising(scored[0], scored[2])
        entries.append([field[candidates] for field in scored])

    # This overestimates the distance of pairs that also overlap outside their bitsets, so
    # deduplication keeps the earlier, exact entry.
    rows, col_idx = _find_nearest_by_bitset(
        own_bits, own.lengths, other_bits, sizes, gap, top_k.k + 1
    )
    scored = score_pairs(rows, col_idx, np.zeros_like(rows))
    candidates = scored[2] <= top_k.bars[rows]
    rows, col_idx, distances, common = map(
        np.concatenate, zip(*entries, [field[candidates] for field in scored])
    )
    _, unique_idx = np.unique(rows << shift | col_idx, return_index=True)
    return [
        field[unique_idx]
        for field in (rows, other.columns[col_idx], distances, sizes[col_idx], common)
    ]


def nearest_sets(
    own: Block, others: Iterable[dict], gap: Callable, k: int
) -> Iterator[list]:
    """Yield ``(id, size, other id, other size, overlap)`` for each row's ``k`` nearest sets.

    ``gap`` is the distance function.
    """
    top_k = _TopKNeighbors(len(own.rows), k)
    for other in map(Block, others):
        top_k.add([_find_nearest_in_block(own, other, top_k, gap)])
    for rows, ids, _, sizes, common in top_k.found:
        yield [own.rows[rows], own.lengths[rows], ids, sizes, common]


def commonest_columns(own: Block, others: Iterable[dict]) -> Iterator[list]:
    """Yield ``(id, other id)`` for the column with which each row has the most product terms.

    Ties are broken by lowest id. Rows of ``others`` must not span blocks, and only those that
    ``own`` references are kept in memory.
    """
    (starts, lengths), id_chunks = np.zeros((2, len(own.columns)), np.int64), []
    for other in map(Block, others):
        columns, rows = _intersect_indices(own.columns, other.rows)
        lengths[columns] = counts = other.lengths[rows]
        starts[columns] = sum(map(len, id_chunks)) + np.cumsum(counts) - counts
        id_chunks.append(
            other.columns[other.across[_concat_ranges(other.starts[rows], counts)]]
        )
    ids = np.concatenate(id_chunks)
    stride = ids.max(initial=0) + 1
    for rows, _, other_cells in own.terms(starts, lengths):
        keys = np.sort(rows * stride + ids[other_cells])
        pair_starts, counts = _find_runs(keys)
        rows, other_ids = np.divmod(keys[pair_starts], stride)
        top_idx = _smallest_k_per_row(rows, -counts, 1)
        yield [own.rows[rows[top_idx]], other_ids[top_idx]]


def rows_with_a_zero(rows: np.ndarray, _, values: np.ndarray) -> np.ndarray:
    return np.isin(rows, rows[values == 0])


def nonzero_cells(_rows, _columns, values: np.ndarray) -> np.ndarray:
    return values != 0


def _compute_vector_stats(
    vector_idx: np.ndarray, values: np.ndarray, n_dims: int
) -> np.ndarray:
    """Return the sum, sum of squares and scatter of each vector, zero-filled to ``n_dims``.

    The scatter is the variance times ``n_dims**2``, or NaN for a constant vector.
    """
    total = np.bincount(vector_idx, values)
    squares = np.bincount(vector_idx, values**2)
    max_values = np.zeros(len(total))
    np.maximum.at(max_values, vector_idx, values)
    has_variance = np.bincount(vector_idx, values == max_values[vector_idx]) < n_dims
    scatter = n_dims * squares - total * total
    return np.array(
        [total, squares, np.where(has_variance & (scatter > 0), scatter, np.nan)]
    )


def with_column_totals(arrays: dict, n_users: int) -> dict:
    """Add the statistics that the zero-filled metrics need to a block of complete movie columns."""
    block = Block(arrays)
    return arrays | {
        "totals": _compute_vector_stats(block.across, block.values, n_users)
    }


def _compute_correlations(
    pairs: np.ndarray, x: np.ndarray, y: np.ndarray, n_pairs: int, noise: float
):
    """Return the Pearson correlation per run of ``pairs``, or NaN if either side is constant."""
    pair_starts, counts = _find_runs(pairs)
    pair_starts, counts, correlations = (
        pair_starts[counts > 1],
        counts[counts > 1],
        np.full(n_pairs, np.nan),
    )
    groups = np.arange(len(counts)).repeat(counts)
    idx = _concat_ranges(pair_starts, counts)

    def group_mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(groups, values) / counts

    x, y = (side[idx] - group_mean(side[idx])[groups] for side in (x, y))
    var_x = group_mean(x * x)
    var_y = group_mean(y * y)
    std_product = np.where(
        (var_x > noise) & (var_y > noise), np.sqrt(var_x * var_y), np.nan
    )
    correlations[pairs[pair_starts]] = np.clip(group_mean(x * y) / std_product, -1, 1)
    return correlations


def summed_measures(
    own: Block, others: Iterable[dict], metrics: list[str], n_users: int, noise: float
) -> Iterator[list]:
    """Yield ``(user, movie, defined correlations, *metrics)``, summed over the user's other movies.

    The rows of ``own`` are movies, holding their ratings plus a 0 for each user to be scored.
    Repeated ``(user, movie)`` queries are deduplicated. For any metric other than ``pearson``,
    ``others`` must be prepared by ``with_column_totals``.
    """
    query_cells = np.flatnonzero(own.values == 0)
    cell_to_query = np.cumsum(own.values == 0) - 1
    has_result = np.zeros(len(query_cells), bool)
    sums = {name: np.zeros(len(query_cells)) for name in ("n_terms", *metrics)}
    total_a, squares_a, scatter_a = _compute_vector_stats(own.down, own.values, n_users)
    for other in map(Block, others):
        if set(metrics) != {"pearson"}:
            total_b, squares_b, scatter_b = other.arrays["totals"]
        for rows, cells, other_cells in own.terms(*own.links(other)):
            col_idx = other.across[other_cells]
            keys, order = _sort_with_indices(rows * len(other.columns) + col_idx)
            _, lengths = _find_runs(keys)
            pairs = np.arange(len(lengths)).repeat(lengths)
            x = own.values_at(cells[order])
            y = other.values_at(other_cells[order])
            queried = np.flatnonzero(x == 0)
            a = rows[queried]
            b = col_idx[order[queried]]
            dot = np.bincount(pairs, x * y)[pairs[queried]]
            terms = {}
            if "euclidean" in sums:
                terms["euclidean"] = np.sqrt(
                    np.maximum(squares_a[a] + squares_b[b] - 2 * dot, 0)
                )
            if "cosine" in sums:
                terms["cosine"] = dot / np.sqrt(squares_a[a] * squares_b[b])
            if "pearson_filled" in sums:
                covariance = n_users * dot - total_a[a] * total_b[b]
                terms["pearson_filled"] = covariance / np.sqrt(
                    scatter_a[a] * scatter_b[b]
                )
            if "pearson" in sums:
                is_needed = np.zeros(len(lengths), bool)
                is_needed[pairs[queried]] = True
                idx = np.flatnonzero(is_needed[pairs] & (x != 0))
                corr = _compute_correlations(
                    pairs[idx], x[idx], y[idx], len(lengths), noise
                )[pairs[queried]]
                terms |= {"pearson": corr, "n_terms": np.isfinite(corr) * 1.0}
            query_idx = cell_to_query[cells[order[queried]]]
            is_rated = squares_a[a] > 0
            has_result[query_idx] = True
            for name, term in terms.items():
                np.add.at(
                    sums[name],
                    query_idx,
                    np.where(is_rated & np.isfinite(term), term, 0),
                )
    ids = own.columns[own.across[query_cells]], own.rows[own.down[query_cells]]
    has_result[1:] &= (ids[0][1:] != ids[0][:-1]) | (ids[1][1:] != ids[1][:-1])
    yield [
        field[has_result]
        for field in (*ids, sums.pop("n_terms").astype(np.int64), *sums.values())
    ]


# Centroids are partitioned by movie id modulo this prime, then modulo the number of partitions.
PARTITION_PRIME = 65_521

# A margin over the second-nearest centroid that is safe from rounding to 6 decimals.
_MIN_SAFE_MARGIN = 1e-5

# Maximum number of movies, those with the most product terms, multiplied as a dense matrix.
_DENSE_MOVIES = 32


class BlockCentres:
    """The coordinates of ``k`` centroids, restricted to the movies in a block of ``users``.

    ``parts`` holds the centroid partitions and may also include these users' labels and margins
    (``leads``) from the previous iteration.
    """

    def __init__(self, users: Block, parts: Iterable[dict], k: int):
        self.users = users
        self.k = k
        self.norms = np.zeros(k)
        self.growth = np.zeros(k)
        self.divisors = np.ones(k)
        self.squares = np.zeros(k)
        self.earlier = None
        cluster_ids, totals = [], []
        # Movies are indexed in arrival order. Index 0 is reserved for those in no centroid.
        movie_idx = np.zeros(len(users.columns), np.int32)
        lengths = [np.zeros(1, np.int64)]
        drift = [np.zeros(1, np.float32)]
        for arrays in parts:
            if "labels" in arrays:
                self.earlier = arrays
                continue
            partition = Block(arrays)
            if "norms" in arrays:
                self.norms += arrays["norms"]
            else:
                self.norms[partition.columns] += np.bincount(
                    partition.across, partition.values**2
                )
            columns, rows = _intersect_indices(users.columns, partition.rows)
            movie_idx[columns] = np.arange(len(rows)) + sum(map(len, lengths))
            lengths.append(partition.lengths[rows])
            cells = _concat_ranges(partition.starts[rows], lengths[-1])
            cluster_ids.append(
                _downcast_unsigned(partition.columns).take(partition.across.take(cells))
            )
            totals.append(arrays["levels"].take(arrays["codes"].take(cells)))
            drift.append(
                arrays["drift"][rows] if "drift" in arrays else np.zeros(len(rows))
            )
            self.growth += arrays.get("growth", 0)
            self.squares += arrays.get("squares", 0)
            self.divisors = arrays.get("divisors", self.divisors)
        self.owners, self.totals, self.lengths = map(
            np.concatenate, (cluster_ids, totals, lengths)
        )
        self.places, self.starts = movie_idx, np.cumsum(self.lengths) - self.lengths
        self.drift = np.concatenate(drift).take(movie_idx)

    @cached_property
    def _dense(self) -> tuple[np.ndarray, np.ndarray]:
        """Dense cluster totals for the most frequent movies, and each column's row there, or 0."""
        term_counts = np.bincount(self.users.across) * self.lengths[self.places]
        frequent = np.flatnonzero(term_counts * _DENSE_MOVIES > len(self.users.rows))
        frequent = frequent[
            np.argsort(-term_counts[frequent], kind="stable")[:_DENSE_MOVIES]
        ]
        dense_idx = np.zeros(len(term_counts), np.uint8)
        movies = self.places[frequent]
        dense_idx[frequent] = 1 + np.arange(len(frequent))
        cells = _concat_ranges(self.starts[movies], self.lengths[movies])
        dense_totals = np.zeros((1 + len(frequent), self.k))
        cluster_ids = self.owners[cells]
        dense_totals[dense_idx[frequent].repeat(self.lengths[movies]), cluster_ids] = (
            self.totals[cells]
        )
        return dense_totals, dense_idx

    def _dots(
        self, row_idx: np.ndarray, col_idx: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return the dot product of each sparse row, numbered from 0, with every centroid."""
        (dense_totals, dense_idx), n_rows = self._dense, row_idx[-1] + 1
        dense_idx = dense_idx.take(col_idx)
        movies = self.places.take(col_idx)
        dense_ratings = np.zeros((n_rows, len(dense_totals)))
        dense_ratings[row_idx, dense_idx] = values
        match_counts = self.lengths.take(movies) * (dense_idx == 0)
        cells = _concat_ranges(self.starts.take(movies), match_counts)
        keys = (row_idx * self.k).repeat(match_counts)
        products = values.repeat(match_counts)
        keys += self.owners.take(cells)
        products *= self.totals.take(cells)
        dots = dense_ratings @ dense_totals
        dots += np.bincount(keys, products, dots.size).reshape(dots.shape)
        return dots / self.divisors

    def nearest(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of ``(row, nearest centroid, squared distance, margin to second nearest)``."""
        users, k = self.users, self.k
        batch_starts, batch_sizes = _find_runs(
            np.cumsum(users.lengths[rows]) * k // (16 * _TERMS_PER_BATCH)
        )
        for start, size in zip(batch_starts, batch_sizes):
            batch = rows[start : start + size]
            batch_idx = np.arange(size)
            cells = _concat_ranges(users.starts[batch], users.lengths[batch])
            row_idx = batch_idx.repeat(users.lengths[batch])
            values = users.values[cells]
            distances = self.norms - 2 * self._dots(
                row_idx, users.across[cells], values
            )
            labels = np.rint(distances * 1e6).argmin(axis=1)
            min_dist, distances[batch_idx, labels] = (
                distances[batch_idx, labels],
                np.inf,
            )
            yield batch, labels, min_dist + np.bincount(
                row_idx, values**2
            ), distances.min(axis=1) - min_dist

    def against_own_clusters(self) -> list[np.ndarray]:
        """Return five integer-valued arrays that compare each user with their assigned cluster.

        They hold the label, the user's squared norm, the dot product with the cluster's total,
        that total's squared norm, and the cluster size. The stored labels must be the ones these
        centroids were computed from.
        """
        users = self.users
        labels = self.earlier["labels"].astype(np.int64)
        keys = (np.arange(len(self.lengths)) * self.k).repeat(
            self.lengths
        ) + self.owners
        lookup_keys, cells = _sort_with_indices(
            self.places[users.across] * np.int64(self.k) + labels[users.down]
        )
        products = users.values[cells] * self.totals[keys.searchsorted(lookup_keys)]
        squared_norms = np.bincount(users.down, users.values**2)
        dots = np.bincount(users.down[cells], products)
        return [
            labels,
            squared_norms,
            dots,
            self.squares[labels],
            self.divisors[labels].astype(np.int64),
        ]

    def relabel(self, n_partitions: int) -> tuple[dict, list[dict]]:
        """Reassign users and return their labels and margins, plus cluster deltas per partition.

        Distances are recomputed only for users whose margin the centroid shifts may have erased
        (Hamerly, "Making k-means Even Faster", 2010). The labels match a full recomputation.
        """
        users, k = self.users, self.k
        prev_labels = np.full(len(users.rows), -1)
        margins = np.zeros(len(users.rows))
        if self.earlier:
            prev_labels = self.earlier["labels"].astype(np.int64)
            drift_bound = np.add.reduceat(
                users.values * self.drift[users.across], users.starts
            )
            margins = self.earlier["leads"] - (
                self.growth[prev_labels] - self.growth.min() + 2 * drift_bound
            )
        labels = prev_labels.copy()
        for batch, batch_labels, _, batch_margins in self.nearest(
            np.flatnonzero(margins <= _MIN_SAFE_MARGIN)
        ):
            labels[batch], margins[batch] = batch_labels, batch_margins

        reassigned, size_deltas, terms = (
            np.flatnonzero(labels != prev_labels),
            np.zeros(k, np.int64),
            [],
        )
        for sign, clusters in [(1, labels), (-1, prev_labels)][
            : 2 if self.earlier else 1
        ]:
            cells = _concat_ranges(users.starts[reassigned], users.lengths[reassigned])
            cluster_ids = clusters[reassigned].repeat(users.lengths[reassigned])
            terms.append(
                (
                    users.across[cells] * np.int64(k) + cluster_ids,
                    sign * users.values[cells],
                )
            )
            size_deltas += sign * np.bincount(clusters[reassigned], minlength=k)
        keys, totals = _sum_by_key(*map(np.concatenate, zip(*terms)))
        deltas = {
            "movies": users.columns[keys // k],
            "owners": _downcast_unsigned(keys % k),
            "totals": _downcast_signed(totals),
        }
        partition_ids, order = _sort_with_indices(
            deltas["movies"] % PARTITION_PRIME % n_partitions
        )
        partition_deltas = [
            {name: array[idx] for name, array in deltas.items()}
            | {"joined": size_deltas}
            for idx in np.split(
                order, partition_ids.searchsorted(np.arange(1, n_partitions))
            )
        ]
        margin_lower_bounds = np.nextafter(
            np.minimum(margins, 1e4).astype(np.float16), np.float16(-1)
        )
        return {
            "labels": _downcast_unsigned(labels),
            "leads": margin_lower_bounds,
        }, partition_deltas


def _sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    keys, order = _sort_with_indices(keys)
    key_starts, _ = _find_runs(keys)
    return keys[key_starts], *(
        np.add.reduceat(array[order], key_starts) for array in values
    )


def update_centres(inputs: Iterable[dict], k: int) -> tuple[dict, np.ndarray]:
    """Apply all blocks' deltas to a centroid partition; return it and each centroid's squared shift.

    A partition stores cluster totals, which are integers and so stay exact. An empty cluster keeps
    its previous centroid. ``growth`` is the change in each centroid's squared norm, and a movie's
    ``drift`` is the largest gain in one centroid's weight relative to another's.
    """
    old_sizes = np.zeros(k, np.int64)
    size_deltas = 0
    divisors = np.ones(k)
    terms = []
    for arrays in inputs:
        if "joined" in arrays:
            size_deltas = size_deltas + arrays["joined"]
            totals = arrays["totals"].astype(float)
            terms.append(
                (arrays["movies"], arrays["owners"], np.zeros(len(totals)), totals)
            )
        else:
            partition = Block(arrays)
            old_sizes = arrays.get("members", old_sizes)
            divisors = arrays.get("divisors", divisors)
            ids = partition.rows[partition.down], partition.columns[partition.across]
            terms.append((*ids, partition.values, np.zeros(len(partition.values))))
    movies, cluster_ids, old_totals, deltas = map(np.concatenate, zip(*terms))
    movies, movie_idx = np.unique(movies, return_inverse=True)
    keys, old_totals, deltas = _sum_by_key(
        movie_idx * k + cluster_ids, old_totals, deltas
    )
    (movie_idx, cluster_ids), new_sizes = np.divmod(keys, k), old_sizes + size_deltas

    totals = np.where(
        new_sizes[cluster_ids] > 0,
        old_totals * (old_sizes[cluster_ids] > 0) + deltas,
        old_totals,
    )
    old_means = old_totals / divisors[cluster_ids]
    divisors = np.where(new_sizes > 0, new_sizes, divisors)
    new_means, (movie_starts, _), is_nonzero = (
        totals / divisors[cluster_ids],
        _find_runs(movie_idx),
        totals != 0,
    )
    shifts = new_means - old_means
    max_gain = np.maximum.reduceat(shifts.clip(min=0), movie_starts)
    drift = (max_gain - np.minimum.reduceat(shifts.clip(max=0), movie_starts)).astype(
        np.float32
    )
    centroids = build_block_arrays(
        movies[movie_idx[is_nonzero]], cluster_ids[is_nonzero], totals[is_nonzero]
    )
    centroids |= {
        "members": new_sizes,
        "divisors": divisors,
        "norms": np.bincount(cluster_ids, new_means**2, k),
        "squares": np.bincount(cluster_ids, totals**2, k),
        "growth": np.bincount(cluster_ids, new_means**2 - old_means**2, k),
        "drift": np.nextafter(
            drift[movies.searchsorted(centroids["rows"])], np.float32(np.inf)
        ),
    }
    return centroids, np.bincount(cluster_ids, shifts**2, k)
