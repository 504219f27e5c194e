"""Non-personalized recommenders based on popularity or average rating."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
)

from reelkin.functions.measures import round_score
from reelkin.operators.matrix import CELL_KEY, RatingMatrix
from reelkin.plans.parallel import repartition_for_output
from reelkin.plans.ranking import top_per_group, add_row_index
from reelkin.plans.scratch import materialize_with_count
from reelkin.plans.skew import broadcast_if_fits
from reelkin.sources.schemas import GENDERS

_SEGMENT_KEY = ["age", "gender"]


def _recommend_from_broadcast_ranking(
    matrix: RatingMatrix, seen: DataFrame, n: int
) -> DataFrame:
    """Recommend for short histories from a broadcast ranking ``n`` longer than any of them."""
    ranking_size = matrix.users.rows_per_part + n
    top_items = (
        matrix.items.sizes.orderBy(desc("size"), "item_id")
        .limit(ranking_size)
        .toArrow()
    )
    top_items = top_items.append_column(
        "place", pa.array(range(len(top_items)), pa.int32())
    )
    ranking = broadcast(matrix.spark.createDataFrame(top_items))
    unseen_positions = (
        f"slice(array_except(sequence(0, size(taken) + {n}), taken), 1, {n})"
    )
    return (
        seen.join(ranking, "item_id", "left")
        .groupBy("user_id")
        .agg(collect_list("place").alias("taken"))
        .selectExpr("user_id", f"posexplode({unseen_positions}) AS (before, place)")
        .join(ranking, "place")
        .selectExpr("user_id", "before + 1 AS rank", "item_id", "size")
    )


def _recommend_from_full_ranking(
    matrix: RatingMatrix, seen: DataFrame, n: int
) -> DataFrame:
    """Recommend for long histories by joining each to as many ranking pages as it may need."""
    page_size = matrix.users.rows_per_part
    ranking, _ = add_row_index(matrix.items.sizes, [desc("size"), "item_id"])
    history_sizes = seen.groupBy("user_id").count()
    user_pages = history_sizes.selectExpr(
        "user_id", f"explode(sequence(0L, (count + {n}) div {page_size})) AS page"
    )
    ranking_pages = ranking.groupBy(expr(f"position div {page_size} AS page")).agg(
        expr("collect_list(struct(item_id, size, position)) AS movies")
    )
    candidates = repartition_for_output(
        user_pages.join(ranking_pages, "page"), matrix.n_cells, "user_id", "page"
    )
    unseen = candidates.selectExpr("user_id", "inline(movies)").join(
        seen, CELL_KEY, "left_anti"
    )
    return top_per_group(unseen, ["user_id"], ["position"], n).drop("position")


def recommend_popular_unseen(
    matrix: RatingMatrix, n: int, targets: DataFrame | None = None
) -> DataFrame:
    """Return ``(user_id, rank, item_id, n_users)`` for each user's most popular unseen movies."""
    short_histories, long_histories = matrix.by_history_length(matrix.seen_by(targets))
    recommendations = _recommend_from_broadcast_ranking(matrix, short_histories, n)
    if long_histories is not None:
        recommendations = recommendations.unionByName(
            _recommend_from_full_ranking(matrix, long_histories, n)
        )
    return recommendations.withColumnRenamed("size", "n_users")


def recommend_for_cold_start_users(
    matrix: RatingMatrix, profiles: DataFrame, n: int, min_raters: int
) -> DataFrame:
    """Recommend the top-rated movies in a user's age and gender segment, or else overall."""
    score_order = [desc("score"), "item_id"]
    sorted_movies = expr(
        "sort_array(collect_list(struct(-score AS merit, item_id, score))) AS movies"
    )
    overall_top = (
        matrix.items.totals.filter(col("size") >= min_raters)
        .select("item_id", round_score(expr("total / size")).alias("score"))
        .orderBy(*score_order)
        .limit(n)
        .agg(sorted_movies)
    )

    users = profiles.select("user_id", *_SEGMENT_KEY)
    segmented_users = users.filter(
        col("gender").isin(*GENDERS) & col("age").isNotNull()
    )
    raters = segmented_users.join(matrix.users.sizes, "user_id", "left_semi")
    segment_means = (
        matrix.users.look_up(matrix.cells, raters)
        .groupBy(*_SEGMENT_KEY, "item_id")
        .agg(count("*").alias("size"), avg("rating").alias("score"))
        .filter(col("size") >= min_raters)
        .withColumn("score", round_score("score"))
    )
    segment_top, n_segments = materialize_with_count(
        top_per_group(segment_means, _SEGMENT_KEY, score_order, n)
        .groupBy(*_SEGMENT_KEY)
        .agg(sorted_movies)
    )

    return (
        users.join(matrix.users.sizes, "user_id", "left_anti")
        .join(broadcast_if_fits(segment_top, n_segments * n), _SEGMENT_KEY, "left")
        .withColumn("source", expr("if(movies IS NULL, 'overall', 'segment')"))
        .withColumn("movies", coalesce("movies", overall_top.scalar()))
        .selectExpr("user_id", "source", "posexplode(movies) AS (before, movie)")
        .selectExpr(
            "user_id", "before + 1 AS rank", "movie.item_id", "movie.score", "source"
        )
    )
