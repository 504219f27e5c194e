"""Jobs that build and slice the user-movie rating matrix in long format."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import graph
from reelkin.operators.catalogue import join_titles
from reelkin.operators.matrix import (
    CELL_KEY,
    RatingMatrix,
    aggregate_cells,
    stack_axes,
    filter_valid_ratings,
)
from reelkin.plans.ranking import rank_large_groups
from reelkin.plans.scratch import materialize_with_count
from reelkin.plans.skew import look_up
from reelkin.sources.dataset import Dataset
from reelkin.sources.output import Output
from reelkin.sources.schemas import MIN_MOVIES_PER_USER


def project_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ratings without timestamps, keeping only the columns a recommender needs."""
    return filter_valid_ratings(Dataset(spark, data_dir).ratings()).select(
        *CELL_KEY, "rating"
    )


def rating_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the sparse matrix as ``cells``: mean rating and rating count per user and movie."""
    cells = aggregate_cells(Dataset(spark, data_dir).ratings())
    return Output(spark, out_dir).publish(cells=cells.select(*CELL_KEY, "rating", "n"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of the distinct users and movies in the matrix."""
    ids = stack_axes(
        filter_valid_ratings(Dataset(spark, data_dir).ratings())
    ).distinct()
    return ids.selectExpr(
        *(f"count_if(axis = '{axis}') AS n_{axis}s" for axis in ("user", "item"))
    )


def id_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a zero-based row index and each movie a column index, in id order."""
    ids = stack_axes(
        filter_valid_ratings(Dataset(spark, data_dir).ratings())
    ).distinct()
    return rank_large_groups(ids, ["axis"], ["id"]).selectExpr(
        "axis", "id", "rank - 1 AS position"
    )


def seen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that each requesting user has rated."""
    data = Dataset(spark, data_dir)
    targets, n_targets = materialize_with_count(data.targets())
    target_ratings = look_up(
        filter_valid_ratings(data.ratings()), targets, "user_id", n_targets, "left_semi"
    )
    return target_ratings.select(*CELL_KEY).distinct()


def seen_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that each requesting user has rated, with their titles and genres."""
    seen_movies = join_titles(
        seen_items(spark, data_dir), Dataset(spark, data_dir).movies(), "genres"
    )
    return seen_movies.select(*CELL_KEY, "title", "genres")


def item_rating_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating vectors of the featured movies in long format."""
    data = Dataset(spark, data_dir)
    ratings = data.ratings().join(data.featured_movies(), "item_id", "left_semi")
    return aggregate_cells(ratings).select("item_id", "user_id", "rating")


def dense_core(
    spark: SparkSession,
    data_dir: str,
    *,
    min_movies: int = MIN_MOVIES_PER_USER,
    min_raters: int = 10,
) -> DataFrame:
    """Return the k-core of the matrix, where neighbours and correlations have enough support."""
    matrix = RatingMatrix.of(Dataset(spark, data_dir).ratings())
    return graph.compute_k_core(matrix, min_movies, min_raters).select(
        *CELL_KEY, "rating"
    )
