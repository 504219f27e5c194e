"""Exact top-k maximum inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. A task
multiplies one block by one shard and selects each query's top k without sorting. These partial
results are merged by tree aggregation, so a task sees only a few lists per query regardless of the
number of shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from reelkin.llm.text import to_list_array, lengths_to_run_ids, positions_in_runs
from reelkin.plans.parallel import estimate_task_count
from reelkin.settings import BROADCAST_COORDINATES

_SCORES_PER_BATCH = 1 << 21
_SCORES_PER_ROW = 100
_TILE_SIDES_PER_LOAD = 4
_INT64_INFO = np.iinfo(np.int64)


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(True)


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, clamped to int64, or null unless ``is_finite``."""
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), quantized)


def _matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[lengths_to_run_ids(lengths), positions_in_runs(lengths)] = values
    return matrix


def _select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that computes integer dot products without rounding or overflow."""
    bound = (
        np.abs(queries, dtype=float).sum(axis=1).max()
        * np.abs(candidates, dtype=float).max()
    )
    if queries.dtype.kind == "f" or bound < 2**52:
        return float
    return np.int64 if bound < 2**62 else object


def _top_k_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(row, column)`` of each row's top ``k`` scores, breaking ties by lowest column."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, dim: int, include_own: bool
) -> pa.Table:
    """Return ``(query_id, query_key, shard, top)`` for one query block and candidate shard.

    ``top`` is an unsorted list of ``(score, vec_id)``.
    """
    shard = shard.sort_by("vec_id")
    query_ids = block["query_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries = _matrix(block["vector"], dim)
    candidates = _matrix(shard["vector"], dim)
    dtype = _select_exact_dtype(queries, candidates)
    candidates_t = candidates.T.astype(dtype)
    self_match_counts = np.searchsorted(vec_ids, query_ids, "right") - np.searchsorted(
        vec_ids, query_ids
    )
    extra_k = 0 if include_own else int(self_match_counts.max())

    top_lists = []
    batch_size = max(1, _SCORES_PER_BATCH // len(vec_ids))
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size].astype(dtype) @ candidates_t
        if dtype is object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        scores = scores.astype(queries.dtype, copy=False)
        rows, cols = _top_k_columns(scores, k + extra_k)
        keep_mask = include_own | (vec_ids[cols] != query_ids[start + rows])
        rows, cols = rows[keep_mask], cols[keep_mask]
        matches = pa.StructArray.from_arrays(
            [scores[rows, cols], vec_ids[cols]], ["score", "vec_id"]
        )
        top_lists.append(
            to_list_array(matches, np.bincount(rows, minlength=len(scores)))
        )
    top = pa.concat_arrays(top_lists)
    return block.select(["query_id", "query_key", "shard"]).append_column("top", top)


def _top_k_entries(entries: Column, k: int) -> Column:
    """Return the top ``k`` ``(score, vec_id)`` entries by descending score, then ascending id.

    Ids are bitwise-inverted for the descending sort so that lower ids come first on ties.
    """

    def invert_id(entry: Column) -> Column:
        return struct(
            entry.score.alias("score"), bitwise_not(entry.vec_id).alias("vec_id")
        )

    return transform(
        F.slice(sort_array(transform(entries, invert_id), False), 1, k), invert_id
    )


def _merge_top_k_lists(
    top_lists: DataFrame, n_shards: int, k: int, fan_in: int
) -> DataFrame:
    while n_shards > 1:
        n_shards = math.ceil(n_shards / fan_in)
        grouped = top_lists.groupBy(
            "query_id", "query_key", (col("shard") % n_shards).alias("shard")
        )
        top_lists = grouped.agg(
            _top_k_entries(flatten(collect_list("top")), k).alias("top")
        )
    return top_lists


def _measure(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    return tuple(vectors.selectExpr("count(*)", "nvl(max(size(vector)), 0)").first())


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    include_own: bool = False,
    fan_in: int = 16,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` best candidates per query.

    ``queries`` is ``(query_id, vector)`` and ``candidates`` is ``(vec_id, vector)``; other columns
    are ignored. Ranks start at 1, and ties are broken by lowest ``vec_id``. Candidates with the
    query's id are excluded unless ``include_own`` is set. If both inputs hold integer vectors,
    scores are exact and clamped to the int64 range.

    Rows with a null id or a null or non-finite vector are dropped, and shorter vectors are
    zero-padded. Query rows are deduplicated, but duplicate candidate rows are ranked separately.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2.")
    spark = queries.sparkSession
    vector_types = [
        df.select("vector").schema[0].dataType for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(array_type.elementType, IntegralType) for array_type in vector_types
    )
    element_type = "BIGINT" if is_integral else "DOUBLE"

    def clean_vectors(df: DataFrame, id_col: str) -> DataFrame:
        typed = df.selectExpr(
            f"bigint({id_col}) {id_col}",
            f"CAST(vector AS ARRAY<{element_type}>) vector",
        )
        return typed.filter(col(id_col).isNotNull() & is_finite("vector"))

    queries, candidates = clean_vectors(queries, "query_id").distinct(), clean_vectors(
        candidates, "vec_id"
    )
    (n_queries, query_dim), (n_candidates, dim) = _measure(queries), _measure(
        candidates
    )
    dim = max(1, query_dim, dim)
    tile_size = max(1, BROADCAST_COORDINATES.of(spark) // _TILE_SIDES_PER_LOAD // dim)
    n_tasks = estimate_task_count(spark, n_queries * n_candidates / _SCORES_PER_ROW)
    n_blocks = max(1, math.ceil(n_queries / tile_size))
    n_shards = max(
        math.ceil(n_candidates / tile_size), math.ceil(min(n_tasks, fan_in) / n_blocks)
    )

    def group_by_tile(df: DataFrame, key: str, partition_col: str, replica_col: str):
        counts = {"block": n_blocks, "shard": n_shards}
        tiled = df.withColumn(
            partition_col, pmod(xxhash64(key), lit(counts[partition_col])).cast("int")
        )
        tiled = tiled.withColumn(
            replica_col, expr(f"explode(sequence(0, {counts[replica_col] - 1}))")
        )
        return tiled.repartition(n_tasks, "block", "shard").groupBy("block", "shard")

    schema = "query_id LONG, query_key LONG, shard INT, "
    schema += f"top ARRAY<STRUCT<score: {element_type}, vec_id: BIGINT>>"

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return pa.table({})
        return _search_tile(block, shard, k, dim, include_own)

    keyed_queries = queries.withColumn("query_key", xxhash64("query_id", "vector"))
    blocks = group_by_tile(keyed_queries, "query_key", "block", "shard")
    shards = group_by_tile(candidates, "vec_id", "shard", "block")
    top_lists = _merge_top_k_lists(
        blocks.cogroup(shards).applyInArrow(search, schema), n_shards, k, fan_in
    )
    ranked = top_lists.select("query_id", posexplode(_top_k_entries(col("top"), k)))
    return ranked.selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "col.score")
