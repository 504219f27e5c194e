"""Compare a bounded number of token sets with one group of sets by Jaccard similarity, in one task.

A table of sets has the schema ``(doc_id, copies, n_shingles, tokens)``. ``tokens`` may omit any
token known to be absent from the other side.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from reelkin.llm.text import lengths_to_offsets, lengths_to_run_ids, positions_in_runs

LINKS_SCHEMA = "doc_id BIGINT, root_id BIGINT, n_links BIGINT"

# Tokens found in at least 1 / _DENSE_SHARE of the members are counted by dense matrix product.
_DENSE_SHARE = 16
_ELEMENTS_PER_BATCH = 1 << 21


def _flatten_sets(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the token lists into parallel arrays of row indices and tokens."""
    token_lists = sets["tokens"].combine_chunks()
    return (
        lengths_to_run_ids(token_lists.value_lengths().to_numpy()),
        token_lists.flatten().to_numpy(),
    )


def _lookup_tokens(
    sets: pa.Table, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each token found in the sorted ``vocabulary``."""
    rows, tokens = _flatten_sets(sets)
    token_indices = np.searchsorted(vocabulary, tokens) % len(vocabulary)
    is_match = vocabulary[token_indices] == tokens
    return rows[is_match], token_indices[is_match]


def qualifying(queries: pa.Table, group: pa.Table, threshold: Fraction) -> pa.Table:
    """Keep the queries that overlap the group's token union enough to possibly match a member."""
    if not (len(queries) and len(group)):
        return queries[:0]
    rows, _ = _lookup_tokens(queries, np.sort(_flatten_sets(group)[1]))
    overlap_bounds = np.bincount(rows, minlength=len(queries))
    sizes = queries["n_shingles"].to_numpy()
    return queries.filter(
        overlap_bounds * threshold.denominator >= sizes * threshold.numerator
    )


def _iter_intersection_sizes(
    queries: pa.Table, members: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the queries-by-members matrix of intersection sizes as ``(start_row, batch)`` pairs."""
    postings, tokens = _flatten_sets(members)
    order = np.argsort(tokens, kind="stable")
    postings, (vocabulary, counts) = postings[order], np.unique(
        tokens[order], return_counts=True
    )
    offsets = lengths_to_offsets(counts)
    n_members = len(members)

    is_dense = counts * _DENSE_SHARE >= n_members
    dense_indices = np.cumsum(is_dense) - 1
    member_matrix = np.zeros((is_dense.sum(), n_members))
    member_matrix[
        lengths_to_run_ids(counts[is_dense]), postings[is_dense.repeat(counts)]
    ] = 1

    all_rows, all_token_ids = _lookup_tokens(queries, vocabulary)
    batch_size = max(
        1, _ELEMENTS_PER_BATCH // max(*member_matrix.shape, len(tokens) // _DENSE_SHARE)
    )
    for start in range(0, len(queries), batch_size):
        batch = slice(*np.searchsorted(all_rows, [start, start + batch_size]))
        rows = all_rows[batch] - start
        token_ids = all_token_ids[batch]
        dense_mask = is_dense[token_ids]
        query_matrix = np.zeros(
            (min(batch_size, len(queries) - start), len(member_matrix))
        )
        query_matrix[rows[dense_mask], dense_indices[token_ids[dense_mask]]] = 1
        sizes = (query_matrix @ member_matrix).astype(np.int64)

        rows = rows[~dense_mask]
        token_ids = token_ids[~dense_mask]
        matched_members = postings[
            offsets[token_ids].repeat(counts[token_ids])
            + positions_in_runs(counts[token_ids])
        ]
        np.add.at(
            sizes.reshape(-1),
            rows.repeat(counts[token_ids]) * n_members + matched_members,
            1,
        )
        yield start, sizes


def _union_components(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Apply the edges ``(src, dst)`` to a union-find forest in place, with full path compression."""
    while (is_unmerged := parents[src] != parents[dst]).any():
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents != parents[parents]).any():
            parents[:] = parents[parents]


def links(queries: pa.Table, members: pa.Table, threshold: Fraction) -> pa.Table:
    """Link sets whose Jaccard similarity is at least ``threshold``.

    Returns one ``LINKS_SCHEMA`` row per linked set, so the output grows with the number of sets
    rather than pairs. ``n_links`` sums the ``copies`` of a set's neighbors, and ``root_id``
    identifies its connected component. Pass the same table twice for a self-join.
    """
    is_self_join = queries is members
    tables = [members] if is_self_join else [members, queries]
    ids, copies, sizes = (
        np.concatenate([table[name].to_numpy() for table in tables])
        for name in ("doc_id", "copies", "n_shingles")
    )
    parents = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    numerator, denominator = threshold.as_integer_ratio()

    for start, intersections in (
        _iter_intersection_sizes(queries, members)
        if len(queries) and len(members)
        else ()
    ):
        start += 0 if is_self_join else len(members)
        unions = (
            sizes[start : start + len(intersections), None]
            + sizes[: len(members)]
            - intersections
        )
        is_linked = denominator * intersections >= numerator * unions
        query_rows, member_rows = np.nonzero(
            np.triu(is_linked, start + 1) if is_self_join else is_linked
        )
        np.add.at(n_links, query_rows + start, copies[member_rows])
        np.add.at(n_links, member_rows, copies[query_rows + start])
        _union_components(parents, query_rows + start, member_rows)

    result = pa.table({"doc_id": ids, "root_id": ids[parents], "n_links": n_links})
    return result.filter(n_links > 0)
