"""Test k-means against a dense NumPy reference, and test peer sampling."""

from collections import Counter

import numpy as np
import pytest

from reelkin.jobs import clusters
from reelkin.operators.peers import sample_peers, find_all_peers
from reelkin.sources.output import Output
from tests.datasets import as_line, make_ratings
from tests.support import (
    DenseMatrix,
    count_max_task_rows,
    rows,
    squared_distances,
    write_tables,
)


def compute_cluster_means(
    points: np.ndarray, labels: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    groups = (points[labels == label] for label in range(len(centroids)))
    return np.array(
        [
            g.mean(axis=0) if len(g) else centroid
            for g, centroid in zip(groups, centroids)
        ]
    )


def to_dense_centroids(coordinates: list, dense: DenseMatrix) -> np.ndarray:
    centroids = np.zeros(
        (max(row.cluster_id for row in coordinates) + 1, len(dense.items))
    )
    for row in coordinates:
        centroids[row.cluster_id, dense.items.index(row.item_id)] = row.weight
    return centroids


@pytest.mark.parametrize("k", [7, 66])
def test_deterministic_init_matches_dense_kmeans(spark, awkward_dir, either_plan, k):
    """With the larger k, the initial centroids include duplicates, leaving some clusters empty."""
    points = DenseMatrix.of(awkward_dir).counts
    centroids = points[:k]
    for _ in range(3):
        labels = squared_distances(points, centroids).round(6).argmin(axis=1)
        centroids = compute_cluster_means(points, labels, centroids)

    assignments_df = clusters.kmeans_reproducible(spark, awkward_dir, k=k, passes=3)
    _, actual_labels, distances = zip(*rows(assignments_df))
    assert list(actual_labels) == labels.tolist()
    assert distances == pytest.approx(
        ((points - centroids[labels]) ** 2).sum(axis=1), abs=1e-9
    )


def test_fit_converges_and_saves_centroids(spark, sample_dir, tmp_path, either_plan):
    dense = DenseMatrix.of(sample_dir)
    clusters.kmeans_fit(spark, sample_dir, tmp_path, k=12, seed=5)
    output = Output(spark, tmp_path)
    centroids = to_dense_centroids(output.read("centres").collect(), dense)
    params = {"k": 12, "seed": 5, "max_passes": 100, "tolerance": 1e-4}
    assert output.notes == params | {"passes": output.notes["passes"], "settled": True}
    assert len(np.unique(centroids, axis=0)) == 12

    labels = squared_distances(dense.counts, centroids).round(6).argmin(axis=1)
    assert compute_cluster_means(dense.counts, labels, centroids) == pytest.approx(
        centroids, abs=1e-4
    )


def test_fit_reports_non_convergence_at_max_passes(spark, sample_dir, tmp_path, caplog):
    clusters.kmeans_fit(spark, sample_dir, tmp_path, k=12, max_passes=1)
    metadata = Output(spark, tmp_path).notes
    assert (metadata["passes"], metadata["settled"]) == (1, False)
    assert "has not settled" in caplog.text


def test_users_are_assigned_to_nearest_centroid_with_many_clusters(
    spark, larger_sample_dir
):
    points = DenseMatrix.of(larger_sample_dir).counts
    stored_df = clusters.kmeans_assign(spark, larger_sample_dir).filter(
        "source = 'stored'"
    )
    labels = np.array([label for _, label in rows(stored_df, "user_id", "cluster_id")])
    cluster_ids, labels = np.unique(labels, return_inverse=True)
    means = compute_cluster_means(
        points, labels, np.zeros((len(cluster_ids), points.shape[1]))
    )
    relative_distances = (means**2).sum(axis=1) - 2 * points @ means.T
    assert len(cluster_ids) >= 50
    assert relative_distances[np.arange(len(points)), labels] == pytest.approx(
        relative_distances.min(axis=1), abs=1e-5
    )


def test_profiles_and_peers_use_saved_assignments(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ratings=make_ratings({1: [10, 20], 2: [20, 20, 30], 3: [99], 4: [30]}),
        movies=[(10, "A", "War|Drama"), (20, "B", " War "), (30, "C", None)],
        user_profiles=[
            (1, "F", 25, 8, None),
            (2, "f", 25, 99, None),
            (3, "F", 2, 0, None),
        ],
    )
    assignments_df = spark.createDataFrame(
        [(1, 0), (2, 0), (3, 0), (4, 1)], "user_id LONG, cluster_id INT"
    )
    assignments_df.write.parquet(path := str(tmp_path / "saved"))
    profiles_df = clusters.cluster_profiles(spark, data_dir, assignments=path)
    assert rows(profiles_df.filter("cluster_id = 0").drop("cluster_id")) == [
        (
            attribute,
            value,
            n,
            pytest.approx(n / 3),
            pytest.approx(n / 3 / (n_overall / 4)),
        )
        for attribute, value, n, n_overall in [
            ("age", "25-34", 2, 2),
            ("age", "unknown", 1, 2),
            ("gender", "F", 2, 2),
            ("gender", "unknown", 1, 2),
            ("genre", "(none)", 1, 2),
            ("genre", "War", 1, 1),
            ("genre", "unknown", 1, 1),
            ("occupation", "farmer", 1, 1),
            ("occupation", "other", 1, 1),
            ("occupation", "unknown", 1, 2),
        ]
    ]
    peers_df = clusters.cluster_peers(
        spark, data_dir, assignments=assignments_df, targets=[1, 4]
    )
    assert rows(peers_df) == [(1, 2, 0), (1, 3, 0)]
    counts_df = clusters.peer_counts(spark, data_dir, assignments=assignments_df)
    assert rows(counts_df) == [(1, 0, 2), (2, 0, 2), (3, 0, 2), (4, 1, 0)]


def test_new_users_are_assigned_to_saved_clusters(spark, tmp_path):
    stored_histories = {1: [1, 2, 3], 2: [1, 2, 3], 3: [1, 2, 3], 4: [4, 5], 5: [4, 5]}
    new_ratings = make_ratings({1: [4, 5], 6: [2, 3, 99], 7: [99]})
    data_dir = write_tables(
        tmp_path / "data",
        ratings=make_ratings(stored_histories),
        rating_lines=[
            (line_number, "a.dat", as_line(row))
            for line_number, row in enumerate(new_ratings)
        ],
    )
    assignments_df = clusters.kmeans_assign(spark, data_dir, tmp_path / "out")
    assert rows(assignments_df, "user_id", "source", "n_peers") == [
        *[(user, "stored", 3) for user in (1, 2, 3)],
        *[(user, "stored", 2) for user in (4, 5)],
        (6, "new", 3),
        (7, "new", 2),
    ]

    centroid_paths = Output(spark, tmp_path / "out").paths("centres")
    assert rows(clusters.kmeans_assign(spark, data_dir, tmp_path / "out")) == rows(
        assignments_df
    )
    assert Output(spark, tmp_path / "out").paths("centres") == centroid_paths


def test_choose_k_summary_matches_assignments(spark, awkward_dir, tmp_path):
    points = DenseMatrix.of(awkward_dir).counts
    assignments_df = clusters.kmeans_choose_k(spark, awkward_dir, tmp_path, ks=(3, 200))
    summary = {k: stats for k, *stats in rows(Output(spark, tmp_path).read("summary"))}
    for k in (3, 200):
        *_, labels, n_peers, distances = map(
            np.array, zip(*rows(assignments_df.filter(f"k = {k}")))
        )
        sizes = np.bincount(labels, minlength=k)
        means = compute_cluster_means(points, labels, np.zeros((k, points.shape[1])))
        assert np.count_nonzero(sizes) == min(k, len(np.unique(points, axis=0)))
        assert (n_peers == sizes[labels] - 1).all()
        assert distances == pytest.approx(
            ((points - means[labels]) ** 2).sum(axis=1), abs=1e-9
        )
        assert summary[k] == pytest.approx(
            [distances.sum(), sizes.max(), (sizes == 1).sum()]
        )


def test_peer_sampling_is_uniform_and_deterministic(spark):
    """The clusters have 1, 3000 and 2 members."""
    cluster_expr = "if(id = 0, -1, id div 3001) AS cluster_id"
    members_df = spark.range(3003).selectExpr("id * 7 AS user_id", cluster_expr)
    sampled = rows(sample_peers(members_df))
    assert sampled[0] == (0, -1, 0, None)
    assert sampled[-2:] == [(21007, 1, 1, 21014), (21014, 1, 1, 21007)]
    sample_counts = Counter(peer for user, _, _, peer in sampled[1:-2] if peer != user)
    assert sample_counts.total() == 3000 and set(sample_counts) <= set(
        range(7, 21001, 7)
    )
    assert len(sample_counts) / 3000 == pytest.approx(1 - 1 / np.e, abs=0.03)
    assert rows(sample_peers(members_df.repartition(5))) == sampled
    assert rows(sample_peers(members_df, seed=1)) != sampled


def test_random_peer_has_same_occupation(spark, awkward_dir):
    sampled_df = clusters.random_peer(spark, awkward_dir)
    assert rows(sampled_df.drop("peer_id")) == rows(
        clusters.peer_counts(spark, awkward_dir)
    )
    occupations = dict(rows(sampled_df, "user_id", "cluster_id"))
    for user, occupation, n_peers, peer in rows(sampled_df):
        assert peer != user and occupations.get(peer) == (
            occupation if n_peers else None
        )


def test_large_cluster_self_join_is_tiled_across_tasks(spark, tight_limits):
    members_df = spark.range(100).selectExpr("id AS user_id", "'one' AS cluster_id")
    pairs_df = find_all_peers(members_df, members_df.filter("user_id < 50"))
    assert pairs_df.count() == pairs_df.distinct().count() == 50 * 99
    assert count_max_task_rows(pairs_df) < 50 * 99 / 3
