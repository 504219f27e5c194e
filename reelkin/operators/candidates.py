"""Generate candidate movies from the rating histories of similar users.

``links`` is a materialized DataFrame of ``(user_id, neighbor_id)`` pairs from any neighbour
selection method.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from reelkin.operators.matrix import CELL_KEY, RatingMatrix
from reelkin.plans.skew import hash_join, look_up


def join_neighbor_ratings(
    matrix: RatingMatrix, links: DataFrame, n_links: int | None = None
) -> DataFrame:
    """Return one row per link and movie rated by its neighbour, with the neighbour's ``rating``.

    The join can be skewed on either side: a neighbour may have a long history, be chosen by a large
    fraction of all users, or both.
    """
    links = links.withColumnsRenamed({"user_id": "asker_id", "neighbor_id": "user_id"})
    neighbor_ratings = matrix.with_each_cell(
        links, matrix.cells.select(*CELL_KEY, "rating"), n_links
    )
    return neighbor_ratings.withColumnsRenamed(
        {"user_id": "neighbor_id", "asker_id": "user_id"}
    )


def filter_unseen(
    matrix: RatingMatrix, df: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Keep rows whose user has not rated the movie. Passing ``users`` is faster if they are few."""
    return hash_join(df, matrix.seen_by(users), CELL_KEY, matrix.n_cells, "left_anti")


def _generate_candidates_from_sets(matrix: RatingMatrix, links: DataFrame) -> DataFrame:
    """Subtract each user's history from their neighbour's using array set difference.

    Each history is collected into a single row, so this is only suitable for short histories.
    """
    histories = matrix.seen.groupBy("user_id").agg(collect_list("item_id").alias("own"))
    neighbor_histories = look_up(
        links, histories.toDF("neighbor_id", "theirs"), "neighbor_id", matrix.n_cells
    )
    return neighbor_histories.join(histories, "user_id", "left").selectExpr(
        "user_id",
        "explode(array_except(theirs, nvl(own, array()))) AS item_id",
        "neighbor_id",
    )


def generate_candidates(
    matrix: RatingMatrix, links: DataFrame, n_links: int
) -> DataFrame:
    """Return ``(user_id, item_id, neighbor_id)`` for movies rated by the neighbour but not the user.

    Movies are included regardless of how low the neighbour rated them.
    """
    has_few_links = n_links < matrix.users.count / 2
    if not has_few_links and not matrix.users.n_hot:
        return _generate_candidates_from_sets(matrix, links)
    neighbor_items = join_neighbor_ratings(matrix, links, n_links).select(
        *CELL_KEY, "neighbor_id"
    )
    return filter_unseen(matrix, neighbor_items, links if has_few_links else None)


def compute_history_differences(matrix: RatingMatrix, links: DataFrame) -> DataFrame:
    """Subtract the user's binary seen vector from the neighbour's, over movies either has rated."""
    key_cols = [*CELL_KEY, "neighbor_id"]
    neighbor_items = join_neighbor_ratings(matrix, links).selectExpr(
        *key_cols, "1 AS sign"
    )
    user_items = matrix.users.look_up(matrix.seen, links).selectExpr(
        *key_cols, "-1 AS sign"
    )
    return (
        neighbor_items.union(user_items)
        .groupBy(*key_cols)
        .agg(expr("int(sum(sign)) AS diff"))
    )


def check_candidate_availability(
    matrix: RatingMatrix,
    links: DataFrame,
    candidates: DataFrame,
    targets: DataFrame | None,
) -> DataFrame:
    """Report each target user's candidate count, with a ``status`` giving the reason if it is 0.

    Covers all users if ``targets`` is None.
    """
    rating_counts = matrix.users.sizes
    candidate_counts = candidates.groupBy("user_id").count()
    return (
        (
            rating_counts
            if targets is None
            else targets.join(rating_counts, "user_id", "left")
        )
        .join(links, "user_id", "left")
        .join(candidate_counts, "user_id", "left")
        .selectExpr(
            "user_id",
            "neighbor_id",
            "coalesce(size, 0) AS n_seen",
            "coalesce(count, 0) AS n_candidates",
            """CASE WHEN size IS NULL THEN 'no_ratings' WHEN neighbor_id IS NULL THEN 'no_peer'
                WHEN count IS NULL THEN 'no_candidates' ELSE 'ok' END AS status""",
        )
    )
