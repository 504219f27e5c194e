"""User similarity jobs based on which movies each user rated, ignoring the rating values."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.candidates import compute_history_differences
from reelkin.operators.graph import find_connected_components
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.neighbors import (
    approximate_nearest_users,
    nearest_users,
    find_similar_user_pairs,
)
from reelkin.plans.scratch import materialize
from reelkin.sources.dataset import Dataset


def user_knn(
    spark: SparkSession, data_dir: str, *, k: int = 2, include_self: bool = False
) -> DataFrame:
    """Return each user's exact ``k`` nearest neighbours by distance between binary history vectors.

    With ``include_self``, each user is also returned as their own neighbour at rank 0.
    """
    matrix = RatingMatrix.of(Dataset(spark, data_dir).ratings())
    return nearest_users(matrix, k, include_self=include_self).drop("n_movies")


def nearest_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbour of each requesting user."""
    dataset = Dataset(spark, data_dir)
    neighbors = nearest_users(RatingMatrix.of(dataset.ratings()), 1, dataset.targets())
    return neighbors.select("user_id", "neighbor_id", "distance")


def approx_user_knn(
    spark: SparkSession, data_dir: str, *, slack: float = 1.1
) -> DataFrame:
    """Return an approximate nearest neighbour per user, using a bounded number of comparisons each.

    For at least 90% of users, the distance is at most ``slack`` times the exact nearest distance.
    """
    neighbors = approximate_nearest_users(
        RatingMatrix.of(Dataset(spark, data_dir).ratings()), slack
    )
    return neighbors.select("user_id", "n_movies", "neighbor_id", "distance")


def approx_similar_users(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Return user pairs whose histories have a high Jaccard similarity, such as duplicate accounts.

    The search uses ``threshold`` to prune nearly all pairs without missing any that meet it.
    """
    return find_similar_user_pairs(
        RatingMatrix.of(Dataset(spark, data_dir).ratings()), threshold
    )


def profile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requesting user's history with their nearest neighbour's, one row per movie.

    ``diff`` is 1 if only the neighbour rated the movie, -1 if only the user did, and 0 if both did.
    """
    dataset = Dataset(spark, data_dir)
    matrix = RatingMatrix.of(dataset.ratings())
    neighbors = nearest_users(matrix, 1, dataset.targets()).select(
        "user_id", "neighbor_id"
    )
    return compute_history_differences(matrix, materialize(neighbors))


def neighbor_components(spark: SparkSession, data_dir: str, *, k: int = 2) -> DataFrame:
    """Return each user's connected component and in-degree in the ``k``-nearest-neighbour graph."""
    matrix = RatingMatrix.of(Dataset(spark, data_dir).ratings())
    edges = materialize(nearest_users(matrix, k).select("user_id", "neighbor_id"))
    components = find_connected_components(edges.toDF("node_id", "other_id"))
    components = components.withColumnRenamed("node_id", "user_id")
    in_degrees = edges.groupBy("neighbor_id").count().toDF("user_id", "times_chosen")
    return (
        matrix.users.sizes.join(components, "user_id", "left")
        .join(in_degrees, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(component_id, user_id) AS component_id",
            "coalesce(component_size, 1) AS component_size",
            "coalesce(times_chosen, 0) AS times_chosen",
        )
    )
