"""Tests that shared operators keep shuffle volume low, even on inputs with many partitions."""

import numpy as np
import pytest

from reelkin import settings
from reelkin.functions import sparse
from reelkin.operators.candidates import generate_candidates
from reelkin.operators.matrix import validate_matrix_shape
from reelkin.operators.profiles import find_favourite_genres
from tests.support import configured, count_max_task_rows, measured
from tests.test_blocks import MANY_TASKS_CONF, make_block
from tests.test_growth import long_tailed, make_matrix


@pytest.fixture(scope="module", autouse=True)
def many_tasks(spark):
    with configured(spark, MANY_TASKS_CONF | {settings.BROADCAST_ROWS.key: 50}):
        yield


@pytest.fixture(scope="module")
def case(spark):
    """Return a boolean user-item interaction array and its ``RatingMatrix``."""
    seen = long_tailed(300, 200)
    return seen, make_matrix(spark, seen)


def test_per_user_aggregation_shuffles_about_one_row_per_user(spark, case):
    seen, matrix = case
    with measured(spark) as metrics:
        user_counts = matrix.cells.groupBy("user_id").count().collect()
    assert sorted(user_counts) == list(enumerate(seen.sum(axis=1)))
    assert metrics["shuffled"] < 1.1 * len(seen)


def test_long_history_is_split_across_tasks(spark):
    matrix = make_matrix(spark, np.ones((1, 4000)))
    assert count_max_task_rows(matrix.cells) < 0.7 * matrix.n_cells


def make_disjoint_ratings_block(n_cells: int) -> dict:
    """Build a block of 100 users with widely spread movie IDs and no movies in common."""
    cell_indices = np.arange(n_cells)
    movie_ids = 7 * cell_indices + 2**40 * (cell_indices > n_cells / 2)
    return sparse.build_block_arrays(cell_indices % 100, movie_ids, np.ones(n_cells))


def test_centroid_deltas_serialize_compactly():
    users = sparse.Block(make_disjoint_ratings_block(20_000))
    centroids = [make_block(np.eye(5))]
    _, [deltas] = sparse.BlockCentres(users, centroids, 5).relabel(1)
    serialized = sparse.serialize_arrays(**deltas)
    updated_centroids = sparse.Block(
        sparse.update_centres([sparse.deserialize_arrays(serialized)], 5)[0]
    )
    assert updated_centroids.rows.tolist() == users.columns.tolist()
    assert updated_centroids.values.tolist() == [1] * 20_000
    assert len(serialized) < 4 * 20_000


@pytest.mark.parametrize("total", [0.5, 127, 128, 40_000, 2**31])
def test_centroid_deltas_serialize_losslessly_at_any_magnitude(total):
    users = sparse.Block(make_block(np.array([[total]], float)))
    _, [deltas] = sparse.BlockCentres(users, [make_block(np.eye(1))], 1).relabel(1)
    assert sparse.deserialize_arrays(sparse.serialize_arrays(**deltas))[
        "totals"
    ].tolist() == [total]


@pytest.mark.parametrize(
    "ids", [[], [5, 5, 6], [-(2**63), 2**63 - 1], [-9, *range(99), 2**62]]
)
def test_id_serialization_round_trips(ids):
    deserialized = sparse.deserialize_arrays(
        sparse.serialize_arrays(movies=np.array(ids, np.int64))
    )
    assert {name: array.tolist() for name, array in deserialized.items()} == {
        "movies": ids
    }


def test_favourite_genres_are_counted_without_shuffling_a_row_per_genre(spark):
    """Cover uncatalogued movies, a duplicate entry, and a user with only uncatalogued movies."""
    seen = long_tailed(1000, 60)
    seen[-2:] = False
    seen[-2, 1] = seen[-1, 59] = True
    matrix = make_matrix(spark, seen)
    genres = [
        "War|Drama",
        None,
        "drama| War |War",
        "",
        "Épopée|Action",
        "Action|Drama|Épopée",
    ]
    movie_rows = [(item, genres[item % 6]) for item in range(50)] + [
        (4, "Épopée"),
        (None, "War"),
    ]
    movies_df = spark.createDataFrame(movie_rows, "item_id BIGINT, genres STRING")
    join_result = sorted(find_favourite_genres(matrix, movies_df).collect())
    with configured(spark, {settings.JOINED_CELLS.key: 0}):
        with measured(spark) as metrics:
            actual = sorted(find_favourite_genres(matrix, movies_df).collect())
        assert find_favourite_genres(matrix, movies_df.limit(0)).isEmpty()
    assert actual == join_result and actual[-1] == (998, "(none)")
    assert metrics["shuffled"] < 1.1 * matrix.n_cells


def test_shape_validation_shuffles_fewer_rows_than_ids(spark):
    """One user is missing from the cells, and nulls are not counted as IDs."""
    users = [*range(-1000, 1000), -(2**63), 2**63 - 1, None]
    rating_rows = [(user, user and user % 70) for user in users]
    ratings_df = spark.createDataFrame(rating_rows, "user_id BIGINT, item_id BIGINT")
    cells_df = ratings_df.filter("user_id != 63").selectExpr("*", "1L AS n")
    with measured(spark) as metrics:
        actual = sorted(validate_matrix_shape(ratings_df, cells_df).collect())
    assert actual == [
        ("movies", 70, 70, True),
        ("ratings", 2003, 2001, False),
        ("users", 2002, 2001, False),
    ]
    assert metrics["shuffled"] < len(users) / 4


def test_candidate_generation_shuffles_few_rows_per_user(spark, case):
    """Half of all users have the same neighbour, one has none, and one has no history."""
    seen, matrix = case
    pairs = [(user, user % 2 * (user - 1)) for user in range(1, len(seen) + 1)]
    neighbors_df = spark.createDataFrame(
        [*pairs, (0, None)], "user_id BIGINT, neighbor_id BIGINT"
    )
    with configured(spark, {settings.HOT_KEY_ROWS.key: 40}), measured(spark) as metrics:
        actual = sorted(
            generate_candidates(matrix, neighbors_df, len(pairs) + 1).collect()
        )
    seen = np.pad(seen, (0, 1))
    assert actual == [
        (user, item, neighbor)
        for user, neighbor in pairs
        for item in np.flatnonzero(seen[neighbor] & ~seen[user])
    ]
    assert metrics["shuffled"] < 7 * len(seen)


def test_block_serializes_compactly_with_high_cardinality_movie_ids():
    users = sparse.Block(make_disjoint_ratings_block(20_000))
    transposed = sparse.build_block_arrays(
        users.columns[users.across], users.rows[users.down], users.values
    )
    for arrays in (users.arrays, transposed):
        serialized = sparse.serialize_arrays(**arrays)
        np.testing.assert_equal(sparse.deserialize_arrays(serialized), arrays)
        assert len(serialized) < 5 * 20_000


def test_history_lookup_for_few_users_does_not_shuffle_cells(spark, case):
    seen, matrix = case
    with measured(spark) as metrics:
        actual = sorted(
            matrix.seen_by(spark.range(0, 400, 20).toDF("user_id")).collect()
        )
    assert actual == [
        (user, item) for user, item in zip(*seen.nonzero()) if user % 20 == 0
    ]
    assert metrics["shuffled"] < len(seen)
