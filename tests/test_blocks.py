"""Test that block products match dense NumPy results and shuffle cells, not product terms."""

import tracemalloc
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelkin import settings
from reelkin.functions import measures, sparse
from reelkin.operators import neighbors, recommenders, scoring, similarity
from reelkin.operators.clustering import KMeans, compute_centroid_distances
from reelkin.plans.blocks import compute_block_product
from reelkin.plans.scratch import materialize
from tests.support import configured, measured, rows, squared_distances
from tests.test_clusters import compute_cluster_means
from tests.test_growth import long_tailed, make_matrix, compute_overlaps
from tests.test_searches import lowest

# Low thresholds that partition a few thousand cells into blocks and prevent broadcasting.
SMALL_BLOCKS_CONF = {
    settings.JOINED_CELLS.key: 0,
    settings.BLOCK_CELLS.key: 1000,
    settings.BROADCAST_ROWS.key: 0,
    settings.BROADCAST_COORDINATES.key: 100,
}

# Disable partition coalescing and auto-broadcast so small tables are distributed like large ones.
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def case(spark):
    """Yield a dense ratings array and its RatingMatrix.

    The data includes very popular movies, duplicate users, duplicate movies and an isolated user.
    """
    seen = long_tailed(300, 200)
    dense = seen * np.random.default_rng(0).integers(3, 16, seen.shape) / 3
    dense[1:8], dense[:, 50:53] = dense[0], dense[:, [49]]
    dense[-1] = dense[:, -1] = 0
    dense[-1, -1] = 4
    with configured(spark, SMALL_BLOCKS_CONF):
        yield dense, make_matrix(spark, dense)


def test_item_similarity_does_not_replicate_histories(spark, case):
    dense, matrix = case
    with measured(spark) as task_metrics:
        actual = sorted(similarity.most_similar_items(matrix, 4).collect())
    normalized = dense / np.linalg.norm(dense, axis=0)
    cosines = normalized.T @ normalized
    n_common = compute_overlaps(dense.T > 0)[0]
    ranked = sorted((row.item_id, row.rank, row.similar_item_id) for row in actual)
    assert ranked == lowest(-cosines.round(6), 4, below=0)
    assert [row.n_common for row in actual] == [n_common[row[:2]] for row in actual]
    assert [row.cosine for row in actual] == pytest.approx(
        [cosines[row[:2]] for row in actual]
    )
    assert task_metrics["shuffled"] < 3 * matrix.n_cells


@pytest.mark.parametrize(
    "search", [neighbors.nearest_users, neighbors.most_similar_users]
)
def test_neighbor_search_does_not_replicate_histories(spark, case, search):
    dense, matrix = case
    with measured(spark) as task_metrics:
        actual = sorted(search(matrix, 3).select("user_id", "neighbor_id").collect())
    n_common, hamming = compute_overlaps(dense > 0)
    expected = lowest(-n_common / (n_common + hamming), 3, below=0)
    expected = lowest(hamming, 3) if search is neighbors.nearest_users else expected
    assert actual == sorted((user, neighbor) for user, _, neighbor in expected)
    assert task_metrics["shuffled"] < 2.5 * matrix.n_cells

    targets_df = spark.range(5, 400, 7).toDF("user_id")
    target_pairs = (
        search(matrix, 3, targets_df).select("user_id", "neighbor_id").collect()
    )
    assert sorted(target_pairs) == [pair for pair in actual if pair.user_id % 7 == 5]


def test_candidate_scoring_does_not_shuffle_terms(spark, case):
    dense, matrix = case
    seen, metrics = dense > 0, scoring.METRICS[1:]
    users, items = np.nonzero(~seen & (np.arange(200) % 25 == 0))
    candidates_df = materialize(
        spark.createDataFrame(pa.table({"user_id": users, "item_id": items}))
    )
    with measured(spark) as task_metrics:
        actual = scoring.score_candidates(matrix, candidates_df, *metrics).collect()

    pearson = np.full((200, 200), np.nan)
    for item_a in np.unique(items):
        for item_b in range(200):
            co_ratings = dense[seen[:, item_a] & seen[:, item_b]][:, [item_a, item_b]]
            if len(co_ratings) and np.ptp(co_ratings, axis=0).all():
                pearson[item_a, item_b] = np.corrcoef(co_ratings.T)[0, 1]
    normalized = dense / np.linalg.norm(dense, axis=0)
    terms = {
        "pearson": pearson,
        "euclidean": np.sqrt(squared_distances(dense.T, dense.T)),
        "cosine": normalized.T @ normalized,
        "pearson_filled": np.corrcoef(dense.T),
    }
    assert len(actual) == len(users) * len(metrics)
    for row in actual:
        idx = row.item_id, seen[row.user_id]
        assert row.score == pytest.approx(np.nansum(terms[row.metric][idx]), abs=1e-6)
        assert row.n_terms == np.isfinite(pearson[idx]).sum()
    assert task_metrics["shuffled"] < 2 * matrix.n_cells + 6 * len(users)


def test_ranking_scored_candidates_adds_no_shuffle(spark, case):
    dense, matrix = case
    users, items = np.nonzero((dense == 0) & (np.arange(200) % 10 == 0))
    candidate_table = pa.table(
        {"user_id": users, "item_id": items, "neighbor_id": users + 1}
    )
    candidates_df = materialize(spark.createDataFrame(candidate_table))
    with measured(spark) as task_metrics:
        scores_df = scoring.score_candidates(
            matrix, candidates_df, "cosine", "pearson_filled"
        )
        ranked = scoring.rank_candidates(matrix, scores_df).collect()
    assert len(ranked) == 2 * len(users)
    assert task_metrics["shuffled"] < 2 * matrix.n_cells + 4.5 * len(users)

    duplicates_df = candidates_df.withColumn("neighbor_id", lit(None).cast("long"))
    union_scores_df = scoring.score_candidates(
        matrix, candidates_df.union(duplicates_df), "cosine"
    )
    cosine_scores = [
        (row.user_id, row.item_id, row.score)
        for row in ranked
        if row.metric == "cosine"
    ]
    assert rows(union_scores_df, "user_id", "item_id", "score") == sorted(
        2 * cosine_scores
    )


def test_round_score_matches_decimal_rounding(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=5000) * 10.0 ** rng.integers(-9, 12, 5000)
    midpoints = (np.rint(values * 1e6) + 0.5) / 1e6
    adjacent_floats = [
        np.nextafter(midpoints, direction) for direction in (-np.inf, np.inf)
    ]
    values = [
        *np.concatenate([values, midpoints, *adjacent_floats]),
        -0.0,
        np.inf,
        np.nan,
        None,
    ]
    rounded_df = spark.createDataFrame(pa.table({"x": values})).select(
        measures.round_score("x"), F.round("x", measures.SCORE_DECIMALS)
    )
    assert all(
        repr(actual) == repr(expected) for actual, expected in rounded_df.collect()
    )


def test_kmeans_iterations_do_not_shuffle_cells(spark, case):
    """The initial centroids include duplicates, so some clusters start out empty."""
    dense, matrix = case
    with measured(spark) as task_metrics:
        clustering = KMeans(matrix).fit_from_lowest_ids(12, 4)
        _, labels, distances = zip(*sorted(clustering.labels.collect()))

    points = (dense > 0) * 1.0
    centroids = points[:12]
    for _ in range(3):
        nearest = squared_distances(points, centroids).round(6).argmin(axis=1)
        centroids = compute_cluster_means(points, nearest, centroids)
    sq_distances = squared_distances(points, centroids)
    actual_centroids = np.zeros_like(centroids)
    for cluster, item, weight in clustering.centres.collect():
        actual_centroids[cluster, item] = weight
    assert actual_centroids == pytest.approx(centroids)
    assert list(labels) == sq_distances.round(6).argmin(axis=1).tolist()
    assert distances == pytest.approx(sq_distances.min(axis=1), abs=1e-9)
    assert task_metrics["shuffled"] < 3 * matrix.n_cells

    shifts = np.linalg.norm(
        compute_cluster_means(points, np.array(labels), centroids) - centroids, axis=1
    )
    assert clustering.advance().farthest_move_from(clustering) == pytest.approx(
        shifts.max()
    )
    reloaded_df = KMeans(matrix).around(clustering.centres).labels
    assert rows(reloaded_df, "user_id", "cluster_id") == list(enumerate(labels))


@pytest.mark.parametrize("seed", range(12))
def test_pruning_users_by_distance_margin_preserves_labels(seed):
    rng, k = np.random.default_rng(seed), 1 + 2 * seed
    points = (rng.random((400, 30)) < 0.2) * rng.geometric(0.6, (400, 30)) * 1.0
    points[:, 0], n_parts = 1, int(rng.choice([1, 3, 40]))
    points[1:3] = points[0]

    def to_block(dense: np.ndarray) -> dict:
        return sparse.build_block_arrays(*dense.nonzero(), dense[dense > 0])

    user_block, centroids, previous_state = (
        sparse.Block(to_block(points)),
        points[:k],
        [],
    )
    parts = [
        to_block((centroids * (np.arange(30) % n_parts == part)).T)
        for part in range(n_parts)
    ]
    for _ in range(25):
        state, deltas = sparse.BlockCentres(
            user_block, parts + previous_state, k
        ).relabel(n_parts)
        labels = squared_distances(points, centroids).round(6).argmin(axis=1)
        assert state["labels"].tolist() == labels.tolist()
        parts = [sparse.update_centres(inputs, k)[0] for inputs in zip(parts, deltas)]
        centroids, previous_state = compute_cluster_means(points, labels, centroids), [
            state
        ]


def test_user_block_computes_centroid_coordinates_only_for_its_movies():
    k, n_movies = 100, 5000
    movie_ids, cluster_ids = np.divmod(np.arange(n_movies * k), k)
    deltas = {
        "movies": movie_ids,
        "owners": cluster_ids,
        "totals": cluster_ids + 1.0,
        "joined": np.full(k, 50),
    }
    part, _ = sparse.update_centres([deltas], k)
    user_block = sparse.Block(
        sparse.build_block_arrays(np.zeros(2, int), np.array([7, n_movies]), np.ones(2))
    )

    tracemalloc.start()
    try:
        [(_, labels, distances, _)] = sparse.BlockCentres(
            user_block, [part], k
        ).nearest(np.arange(1))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert labels.tolist() == [0]
    assert distances == pytest.approx([(n_movies - 1) * 0.02**2 + 0.98**2 + 1])
    assert peak_bytes < n_movies * k


def collect_with_peak_memory(iterator: Iterator) -> tuple[list, int]:
    """Consume an iterator and return its items and the peak memory usage in bytes."""
    tracemalloc.start()
    try:
        return list(iterator), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_block(dense: np.ndarray) -> dict:
    return sparse.build_block_arrays(*dense.nonzero(), dense[dense > 0])


def test_movies_shared_by_all_centroids_do_not_materialize_product_terms():
    rng = np.random.default_rng(0)
    popularity = np.where(np.arange(500) < 30, 1, 0.01)
    points = (
        (rng.random((400, 500)) < popularity) * rng.integers(1, 4, (400, 500)) * 1.0
    )
    centroids = points[:100] / 3
    block_centroids = sparse.BlockCentres(
        sparse.Block(make_block(points)), [make_block(centroids.T)], 100
    )
    batches, peak_bytes = collect_with_peak_memory(
        block_centroids.nearest(np.arange(400))
    )

    _, labels, distances, _ = map(np.concatenate, zip(*batches))
    sq_distances = squared_distances(points, centroids)
    assert labels.tolist() == sq_distances.round(6).argmin(axis=1).tolist()
    assert distances == pytest.approx(sq_distances.min(axis=1))
    assert peak_bytes < 4 * 400 * 30 * 100


@pytest.mark.parametrize("passes", [1, 3])
def test_centroid_distances_do_not_shuffle_cells(spark, case, passes):
    _, matrix = case
    clustering = KMeans(matrix).fit_from_lowest_ids(12, passes)
    with measured(spark) as task_metrics:
        actual = sorted(compute_centroid_distances(matrix, clustering).collect())
    assert actual == sorted(
        compute_centroid_distances(matrix, clustering.labels).collect()
    )
    assert task_metrics["shuffled"] < matrix.users.count


def test_partial_results_per_row_do_not_grow_with_block_count(case):
    _, matrix = case
    partial_results_df = compute_block_product(
        matrix.seen.selectExpr("user_id", "item_id", "1"),
        matrix.seen.selectExpr("item_id", "user_id", "1"),
        (matrix.n_cells, 50 * SMALL_BLOCKS_CONF[settings.BLOCK_CELLS.key]),
        partial(sparse.nearest_sets, gap=sparse.unshared, k=1),
        "user_id BIGINT, size BIGINT, other_id BIGINT, other_size BIGINT, n_common BIGINT",
    )
    assert partial_results_df.count() == 2 * matrix.users.count


def test_neighbor_search_for_all_users_shuffles_cells_once(spark, case):
    dense, matrix = case
    with measured(spark) as task_metrics:
        actual = rows(neighbors.nearest_users(matrix), "user_id", "rank", "neighbor_id")
    assert actual == lowest(compute_overlaps(dense > 0)[1], 1)
    assert task_metrics["shuffled"] < 1.2 * matrix.n_cells


def test_scoring_few_candidates_shuffles_cells_once(spark, case):
    """The candidates include a movie with no ratings and a user with no history."""
    dense, matrix = case
    users, items = np.nonzero(
        (np.pad(dense, (0, 1)) == 0) & (np.arange(201) % 100 == 0)
    )
    candidates_df = materialize(
        spark.createDataFrame(pa.table({"user_id": users, "item_id": items}))
    )

    def collect_scores() -> dict:
        scores_df = scoring.score_candidates(
            matrix, candidates_df, *scoring.METRICS[1:]
        )
        score_rows = scores_df.select(
            "user_id", "item_id", "metric", "n_terms", "score"
        ).collect()
        return {row[:-1]: row[-1] for row in score_rows}

    with measured(spark) as task_metrics:
        block_scores = collect_scores()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scoring, "pairs_suit_blocks", lambda _: False)
        assert block_scores == pytest.approx(collect_scores(), abs=1e-6)
    assert task_metrics["shuffled"] < matrix.n_cells + 5 * len(users)


@pytest.fixture(scope="module")
def large_block() -> tuple[np.ndarray, dict]:
    """Return a fully populated ratings matrix as a dense array and as a block."""
    dense = np.random.default_rng(0).integers(1, 6, (4000, 100)) * 1.0
    return dense, make_block(dense)


def make_candidate_movie_block() -> sparse.Block:
    """Build a block for one movie, rated 1, 2 and 4 by users 1 to 3 and a candidate for user 0."""
    return sparse.Block(
        sparse.build_block_arrays(
            np.full(4, 500), np.arange(4), np.array([0.0, 1, 2, 4])
        )
    )


def test_pearson_reads_only_ratings_of_common_raters(large_block):
    dense, block = large_block
    batches = sparse.summed_measures(
        make_candidate_movie_block(), [block], ["pearson"], len(dense), 1e-12
    )
    [(_, _, n_terms, score)], peak_bytes = collect_with_peak_memory(batches)
    terms = [
        np.corrcoef([1, 2, 4], ratings)[0, 1]
        for ratings in dense[1:4].T
        if np.ptp(ratings)
    ]
    assert n_terms.tolist() == [len(terms)]
    assert score == pytest.approx([sum(terms)])
    assert peak_bytes < dense.size


def test_euclidean_uses_precomputed_column_totals(large_block):
    dense, block = large_block
    blocks = [sparse.with_column_totals(block, len(dense))]
    candidate_ratings = np.zeros((len(dense), 1))
    candidate_ratings[1:4, 0] = 1, 2, 4
    batches = sparse.summed_measures(
        make_candidate_movie_block(), blocks, ["euclidean"], len(dense), 1e-12
    )
    [(*_, score)], peak_bytes = collect_with_peak_memory(batches)
    assert score == pytest.approx(
        [np.linalg.norm(dense - candidate_ratings, axis=0).sum()]
    )
    assert peak_bytes < dense.size


def test_cosine_uses_precomputed_column_norms(large_block):
    dense, block = large_block
    movie_block = sparse.Block(
        sparse.build_block_arrays(np.array([500]), np.array([7]), np.array([3.0]))
    )
    batches = sparse.highest_cosines(
        movie_block, [sparse.with_column_norms(block)], 5, 6
    )
    [(_, similar_ids, _, cosines)], peak_bytes = collect_with_peak_memory(batches)
    expected = dense[7] / np.linalg.norm(dense, axis=0)
    assert (
        similar_ids.tolist()
        == np.argsort(-expected.round(6), kind="stable")[:5].tolist()
    )
    assert cosines == pytest.approx(expected[similar_ids])
    assert peak_bytes < dense.size


def test_item_similarity_shuffles_cells_once(spark, case):
    _, matrix = case
    with measured(spark) as task_metrics:
        similarity.most_similar_items(matrix, 1).collect()
    assert task_metrics["shuffled"] < 1.2 * matrix.n_cells


def test_neighbor_votes_are_aggregated_and_ranked_in_one_shuffle(spark, case):
    dense, matrix = case
    recommendations_df = recommenders.recommend_from_neighbor_votes(matrix, 10, 3)
    with configured(spark, MANY_TASKS_CONF), measured(spark) as task_metrics:
        actual = recommendations_df.collect()

    n_common, hamming = compute_overlaps(dense > 0)
    jaccard = n_common.astype(float) / (n_common + hamming)
    weights = np.zeros(n_common.shape)
    for user, _, neighbor in lowest(-jaccard, 3, below=0):
        weights[user, neighbor] = jaccard[user, neighbor]
    scores = weights @ dense * (dense == 0)
    n_votes = (weights > 0) * 1 @ (dense > 0)
    ranked = sorted((row.user_id, row.rank, row.item_id) for row in actual)
    assert ranked == [
        (user, rank, item)
        for user, row in enumerate(scores.round(6))
        for rank, item in enumerate(np.argsort(-row, kind="stable")[:10], 1)
        if row[item]
    ]
    assert (
        task_metrics["shuffled"]
        <= 2 * matrix.n_cells + np.count_nonzero(weights) + n_votes.sum()
    )
