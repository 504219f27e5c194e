import math

import numpy as np
import pytest

from reelkin.llm.jobs import nearest_embeddings
from reelkin.llm.jobs_sql import NEAREST_EMBEDDINGS
from reelkin.llm.top_k import quantize, top_k
from tests.llm.corpora import run_duckdb_query, table
from tests.support import assert_same_rows, rows


def search(
    spark,
    queries: list,
    candidates: list,
    k: int,
    element_type: str = "BIGINT",
    **options,
) -> list:
    queries_df = table(
        spark, f"query_id BIGINT, vector ARRAY<{element_type}>, shard STRING", queries
    )
    candidates_df = table(
        spark, f"vec_id BIGINT, vector ARRAY<{element_type}>, score STRING", candidates
    )
    return rows(top_k(queries_df, candidates_df, k, **options))


def test_tiled_search_and_merge_match_brute_force_with_many_ties(spark, either_plan):
    vectors = np.random.default_rng(0).integers(-1, 2, (90, 3)).tolist()
    candidates = list(zip(range(-40, 50), vectors))
    expected = []
    for query_id, query in candidates[::4]:
        scores = sorted((-np.dot(query, v), i) for i, v in candidates if i != query_id)
        expected += [
            (query_id, rank + 1, i, -score)
            for rank, (score, i) in enumerate(scores[:7])
        ]
    assert search(spark, candidates[::4], candidates, 7, fan_in=3) == expected


def test_integer_scores_are_exact_and_saturate_at_int64_bounds(spark):
    large_value = 2**30 + 1
    assert search(
        spark,
        [(0, [large_value, 1])],
        [(1, [large_value, 0]), (2, [large_value, 1])],
        2,
    ) == [
        (0, 1, 2, large_value**2 + 1),
        (0, 2, 1, large_value**2),
    ]
    assert search(spark, [(0, [2**62])], [(1, [-8]), (2, [8]), (3, [1])], 3) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 3, 2**62),
        (0, 3, 1, -(2**63)),
    ]


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid_rows = [
        (None, [9.0]),
        (4, None),
        (5, [9.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
    ]
    vectors = [(1, [1.0, 2.0]), (2, [0.5]), (2, [0.5]), (3, []), *invalid_rows]
    assert search(
        spark, vectors[:1] * 2 + invalid_rows, vectors, 9, "DOUBLE", include_own=True
    ) == [
        (1, 1, 1, 5.0),
        (1, 2, 2, 0.5),
        (1, 3, 2, 0.5),
        (1, 4, 3, 0.0),
    ]


@pytest.mark.parametrize(
    "sides", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_for_empty_input_or_self_match_only(spark, sides):
    assert search(spark, *sides, 3) == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    input_df = table(
        spark, "v ARRAY<FLOAT>", [([0.5, -0.001, 3e38],), ([math.nan],), ([None],)]
    )
    actual = [vector for (vector,) in input_df.select(quantize("v", 256)).collect()]
    assert actual == [[128, -1, 2**63 - 1], None, None]


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, "embeddings", NEAREST_EMBEDDINGS)
    assert_same_rows(nearest_embeddings(spark, sample_dir), expected)
