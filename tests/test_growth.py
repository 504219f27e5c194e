"""Test how cost scales with data size, and the recall that approximate searches trade for it."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count

from reelkin import settings
from reelkin.functions import measures
from reelkin.operators import neighbors, pairs, scoring, similarity, vector_search
from reelkin.operators.factors import FactorModel, FactorSettings
from reelkin.operators.matrix import RatingMatrix
from reelkin.plans.scratch import materialize
from reelkin.sources.output import Output
from reelkin.streaming.lookups import BatchKeys, build_bucketed_upsert
from tests.support import configured, count_max_task_rows, measured, rows


def long_tailed(n_users: int, n_movies: int = 2000) -> np.ndarray:
    """Generate a boolean user-movie matrix with power-law popularity, about 25 movies per user."""
    popularity = np.arange(1, n_movies + 1) ** -0.9
    probabilities = 25 * popularity / popularity.sum()
    return np.random.default_rng(n_users).random((n_users, n_movies)) < probabilities


def make_matrix(spark, ratings: np.ndarray) -> RatingMatrix:
    users, items = ratings.nonzero()
    cells = pa.table(
        {"user_id": users, "item_id": items, "rating": ratings[users, items] * 1.0}
    )
    return RatingMatrix.of(spark.createDataFrame(cells))


def compute_overlaps(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared movie count and the Hamming distance for each pair of users.

    The distance from a user to themselves is set to infinity to exclude self-matches.
    """
    n_common = seen.astype(np.float32) @ seen.T.astype(np.float32)
    hamming = seen.sum(axis=1) + seen.sum(axis=1)[:, None] - 2 * n_common
    np.fill_diagonal(hamming, np.inf)
    return n_common, hamming


@pytest.mark.parametrize(
    "search", [neighbors.nearest_users, neighbors.most_similar_users]
)
def test_shuffled_rows_scale_about_linearly_with_users(spark, search):
    shuffle_counts = []
    conf = {settings.BROADCAST_ROWS.key: 5000, settings.ROWS_PER_TASK.key: 20_000}
    with configured(spark, conf), mock.patch.object(neighbors, "_LOADS_WORTH_A_BAR", 0):
        for seen in map(long_tailed, (600, 1200)):
            matrix = make_matrix(spark, seen)
            with measured(spark) as task_metrics:
                actual = search(matrix, 3).select("user_id", "neighbor_id").collect()
            shuffle_counts.append(task_metrics["shuffled"])
    n_common, hamming = compute_overlaps(seen)
    distances = (
        hamming
        if search is neighbors.nearest_users
        else -n_common / (n_common + hamming)
    )
    top_k = np.argsort(distances, axis=1, kind="stable")[:, :3]
    assert sorted(actual) == sorted(
        (user, neighbor) for (user, _), neighbor in np.ndenumerate(top_k)
    )
    assert shuffle_counts[1] <= 2.5 * shuffle_counts[0]


def test_approx_neighbor_search_uses_bounded_comparisons(spark):
    seen = long_tailed(2000)
    matrices = make_matrix(spark, seen[:1000]), make_matrix(spark, seen)
    n_pairs_small, n_pairs_large = (
        neighbors._generate_minhash_pairs(matrix, None, 1, 0).count()
        for matrix in matrices
    )
    assert n_pairs_large <= 2.3 * n_pairs_small

    with mock.patch.object(
        neighbors, "nearest_users", wraps=neighbors.nearest_users
    ) as exact_search_spy:
        actual = rows(
            neighbors.approximate_nearest_users(matrices[1], 1.1),
            "user_id",
            "neighbor_id",
            "distance",
        )
    user_ids, neighbor_ids, distances = map(np.array, zip(*actual))
    exact_distances = np.sqrt(compute_overlaps(seen)[1])
    assert exact_search_spy.call_count == 1 and user_ids.tolist() == list(range(2000))
    assert (distances == exact_distances[user_ids, neighbor_ids]).all()
    assert (distances <= 1.1 * exact_distances.min(axis=1)).mean() >= 0.93


def test_candidate_item_pairs_do_not_grow_with_rater_count(spark):
    rng, pair_counts = np.random.default_rng(0), []
    for n_users in (1000, 4000):
        preferences = rng.random((n_users, 40)) < 0.1
        seen = np.repeat(preferences, 4, axis=1) & (rng.random((n_users, 160)) < 0.75)
        ratings = seen * rng.integers(1, 6, seen.shape)
        matrix = make_matrix(spark, ratings)
        pair_counts.append(
            similarity._build_sketches(matrix.with_unit_movies(), 1).users.short_pairs
        )
    assert pair_counts[1] <= 1.3 * pair_counts[0] < matrix.users.short_pairs / 4

    normalized = ratings / np.linalg.norm(ratings, axis=0)
    expected = set(zip(*np.nonzero(np.triu(normalized.T @ normalized, 1) >= 0.6)))
    actual = set(
        rows(similarity.find_similar_item_pairs(matrix, 0.5, 1), "item_a", "item_b")
    )
    assert len(expected & actual) >= 0.98 * len(expected) > 100


def test_probing_has_high_recall_without_comparing_all_pairs(spark):
    comparison_counts = []
    search_shells = vector_search._search_shells

    def count_comparisons(probes_df, index_df, size):
        comparison_counts[-1] += (
            probes_df.select("shell").join(index_df.select("shell"), "shell").count()
        )
        return search_shells(probes_df, index_df, size)

    for n_movies in (1000, 4000):
        comparison_counts.append(0)
        factors = np.random.default_rng(0).normal(size=(n_movies, 10))
        table = pa.table({"item_id": range(n_movies), "vector": list(factors)})
        model = FactorModel(FactorSettings(10), None, spark.createDataFrame(table))
        with mock.patch.object(vector_search, "_search_shells", count_comparisons):
            similar_df = model.most_similar_items(10, probes=24)
    assert (
        comparison_counts[1] <= 9 * comparison_counts[0]
        and comparison_counts[1] < 4000**2 / 8
    )

    normalized = factors / np.linalg.norm(factors, axis=1, keepdims=True)
    top_k = np.argpartition(2 * np.eye(4000) - normalized @ normalized.T, 10, axis=1)[
        :, :10
    ]
    actual = rows(similar_df, "item_id", "similar_item_id")
    assert len(actual) == top_k.size
    assert (
        np.mean([similar_item in top_k[item] for item, similar_item in actual]) >= 0.95
    )


def test_probing_returns_bounded_intermediate_matches(spark):
    n_movies = 3000
    search_shells = vector_search._search_shells
    match_counts = []

    def count_matches(*args):
        matches_df = materialize(search_shells(*args))
        match_counts.append(matches_df.count())
        return matches_df

    factors = np.random.default_rng(0).normal(size=(n_movies, 10))
    table = pa.table({"item_id": range(n_movies), "vector": list(factors)})
    model = FactorModel(FactorSettings(10), None, spark.createDataFrame(table))
    with mock.patch.object(vector_search, "_search_shells", count_matches):
        assert model.most_similar_items(10, probes=24).count() == 10 * n_movies
    assert sum(match_counts) < 70 * n_movies


def test_skewed_item_pair_is_split_across_tasks(spark):
    seen = np.zeros((2000, 1003), bool)
    seen[:, 0] = seen[np.arange(2000), 2 + np.arange(2000) // 2] = True
    seen[:5, 1] = True
    conf = {settings.HOT_KEY_ROWS.key: 50, settings.ROWS_PER_TASK.key: 200}
    with configured(spark, conf | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        candidates_df = materialize(
            spark.range(5, 2000).selectExpr("id AS user_id", "1L AS item_id")
        )
        matrix = make_matrix(spark, seen)
        terms_df = scoring.join_candidates_to_history(
            matrix, candidates_df, measures.count_common_raters()
        )
        assert rows(
            terms_df.filter("seen_item_id = 0").groupBy("n_common").count()
        ) == [(5, 1995)]
        assert (
            count_max_task_rows(terms_df.filter("seen_item_id > 0 OR n_common > 0"))
            < 800
        )


def test_long_history_is_replicated_once_per_shard_across_tasks(spark):
    seen = long_tailed(200, 5000)
    seen[0] = True
    replicas_df = pairs._partition_histories_by_shard(
        make_matrix(spark, seen), hot=False
    ).filter("size(items) > 200")
    assert (
        replicas_df.count() == replicas_df.select("lane").distinct().count() < 5000 / 10
    )
    assert count_max_task_rows(replicas_df) <= replicas_df.count() / 2


def test_most_similar_items_does_not_materialize_all_pairs(spark):
    seen = np.random.default_rng(0).random((20, 500)) < 0.5
    matrix = make_matrix(spark, seen)
    with measured(spark) as task_metrics:
        assert len(similarity.most_similar_items(matrix, 3).collect()) == 1500
    assert task_metrics["written"] + task_metrics["shuffled"] < 500 * 499 / 2 / 5


def test_both_pair_aggregation_strategies_return_same_rows(spark):
    seen = long_tailed(40, 100)
    with configured(
        spark, {settings.LONG_HISTORY_THRESHOLD.key: 20, settings.HOT_KEY_ROWS.key: 30}
    ):
        matrix = make_matrix(spark, seen)
    pairs_df = spark.range(300).selectExpr(
        "id % 7 AS item_a", "id % 7 + id div 7 AS item_b"
    )
    n_common = seen.T * 1 @ seen
    expected = [(a, b, n_common[a, b] or None) for a, b in rows(pairs_df)]
    for size_hint in (0, 10**9):
        actual_df = pairs.join_pair_aggregates(
            matrix, pairs_df, count("*").alias("n"), expected=size_hint
        )
        assert rows(actual_df) == expected


def test_small_batch_upsert_and_lookup_avoid_full_scan(spark, tmp_path):
    output = Output(spark, tmp_path)
    key_cols = ["user_id", "item_id"]
    history_df = spark.range(1_000_000).selectExpr(
        "id div 10 AS user_id", "id AS item_id", "0 AS n"
    )
    output.stage(cells=build_bucketed_upsert("user_id", history_df, key_cols))
    batch_df = spark.range(1).selectExpr("7L AS user_id", "75L AS item_id", "1 AS n")
    with measured(spark) as task_metrics:
        output.stage(cells=build_bucketed_upsert("user_id", batch_df, key_cols))
        actual = BatchKeys(batch_df, "user_id").rows_of(output, "cells").collect()
    assert sorted(actual) == [(7, item, int(item == 75)) for item in range(70, 80)]
    assert task_metrics["read"] < 50_000
