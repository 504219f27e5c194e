"""Tests that pruned similarity searches match brute force on random matrices with many ties."""

import numpy as np
import pytest

from reelkin import settings
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.neighbors import (
    most_similar_users,
    nearest_users,
    find_similar_user_pairs,
)
from reelkin.operators.similarity import most_similar_items
from reelkin.sources.schemas import TABLES
from tests.support import configured, rows, squared_distances

SEEDS = [1, 2]


@pytest.fixture(scope="module", params=SEEDS)
def case(request, spark):
    """Yield dense ratings, their ``RatingMatrix`` under random limits, and a neighbour count."""
    rng = np.random.default_rng(request.param)
    seen = rng.random((60, 18)) < np.outer(rng.random(60), 3 / np.arange(2, 20))
    seen[np.arange(60), np.arange(60) % 18] = True
    seen[50:] = seen[rng.integers(0, 3, 10)]
    dense = seen * rng.integers(1, 4, seen.shape)
    ratings = [
        (user, item, float(rating), 0) for (user, item), rating in np.ndenumerate(dense)
    ]
    limits = {
        settings.LONG_HISTORY_THRESHOLD.key: rng.integers(3, 9),
        settings.HOT_KEY_ROWS.key: rng.integers(8, 40),
        settings.LARGE_GROUP_THRESHOLD.key: rng.integers(1, 8),
        settings.BROADCAST_ROWS.key: rng.choice([0, 30, 10_000]),
    }
    with configured(spark, limits):
        matrix = RatingMatrix.of(spark.createDataFrame(ratings, TABLES["ratings"]))
        yield dense, matrix, int(rng.integers(1, 6))


def lowest(distances: np.ndarray, k: int, below: float = np.inf) -> list[tuple]:
    """Return ``(row, rank, column)`` for the ``k`` smallest off-diagonal distances in each row."""
    distances = distances + np.diag([np.inf] * len(distances))
    top_k = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return [
        (row, i + 1, col)
        for (row, i), col in np.ndenumerate(top_k)
        if distances[row, col] < below
    ]


def compute_jaccard_matrix(dense: np.ndarray) -> np.ndarray:
    intersection = (dense > 0) * 1 @ (dense > 0).T
    return intersection / (intersection + squared_distances(dense > 0, dense > 0))


def test_nearest_users(case):
    dense, matrix, k = case
    expected = lowest(squared_distances(dense > 0, dense > 0), k)
    assert rows(nearest_users(matrix, k), "user_id", "rank", "neighbor_id") == expected


def test_most_similar_users(case):
    dense, matrix, k = case
    expected = sorted(
        (user, neighbor)
        for user, _, neighbor in lowest(-compute_jaccard_matrix(dense), k, below=0)
    )
    assert rows(most_similar_users(matrix, k), "user_id", "neighbor_id") == expected


def test_similar_user_pairs(case):
    dense, matrix, k = case
    expected = list(
        zip(*np.nonzero(np.triu(compute_jaccard_matrix(dense), 1) >= k / 6))
    )
    assert rows(find_similar_user_pairs(matrix, k / 6), "user_a", "user_b") == expected


def test_most_similar_items(case):
    dense, matrix, k = case
    normalized = dense / np.linalg.norm(dense, axis=0)
    expected = lowest(-(normalized.T @ normalized).round(6), k, below=0)
    assert (
        rows(most_similar_items(matrix, k), "item_id", "rank", "similar_item_id")
        == expected
    )
