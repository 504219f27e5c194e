"""Jobs that report descriptive statistics on movies, users and the distribution of ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from reelkin.functions.measures import round_score
from reelkin.functions.times import is_valid_timestamp, month_start
from reelkin.functions.titles import parse_genres, extract_movie_name, release_year
from reelkin.operators.catalogue import explode_genres, join_titles
from reelkin.operators.matrix import (
    CELL_KEY,
    aggregate_cells,
    stack_axes,
    filter_valid_ratings,
)
from reelkin.plans.ranking import top_per_group
from reelkin.plans.skew import HotKeys, salted_join
from reelkin.sources.dataset import Dataset
from reelkin.sources.schemas import MIN_MOVIES_PER_USER

# HyperLogLog sketches with 2**14 buckets have a standard error below 1%.
_SKETCH_BITS = 14

_ATTRIBUTES = ("gender", "age", "occupation")


def _compute_item_means(data: Dataset) -> DataFrame:
    return (
        aggregate_cells(data.ratings())
        .groupBy("item_id")
        .agg(
            F.expr("sum(n) AS n_ratings"),
            F.expr("sum(stars) / sum(n) AS mean_rating"),
            F.expr("count(*) AS n_users"),
            F.expr("avg(rating) AS cell_mean"),
        )
    )


def item_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean over all ratings, and a ``cell_mean`` that counts each user once.

    The difference between the two shows the effect of repeat ratings.
    """
    data = Dataset(spark, data_dir)
    item_means = _compute_item_means(data)
    return join_titles(item_means, data.movies()).select(
        "item_id", "title", *item_means.columns[1:]
    )


def item_cell_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each movie's matrix column, ignoring users who did not rate it."""
    return _compute_item_means(Dataset(spark, data_dir)).selectExpr(
        "item_id", "cell_mean AS mean_rating"
    )


def item_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each movie's ratings by UTC month, with a running mean to reveal vote brigading."""
    timestamped_ratings = filter_valid_ratings(
        Dataset(spark, data_dir).ratings()
    ).filter(is_valid_timestamp())
    running_window = Window.partitionBy("item_id").orderBy("month")
    return (
        timestamped_ratings.groupBy("item_id", month_start().alias("month"))
        .agg(
            F.expr("count(*) AS n_ratings"),
            F.expr("count(DISTINCT user_id) AS n_users"),
            F.expr("sum(rating) AS stars"),
        )
        .withColumn("mean_rating", F.expr("stars / n_ratings"))
        .withColumn(
            "running_mean",
            F.sum("stars").over(running_window)
            / F.sum("n_ratings").over(running_window),
        )
        .drop("stars")
    )


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode movies into one row per genre, or '(none)', and split titles into name and year."""
    movies = Dataset(spark, data_dir).movies()
    return (
        movies.withColumns(
            {"name": extract_movie_name("title"), "release_year": release_year("title")}
        )
        .withColumn("genre", explode_outer(parse_genres("genres")))
        .selectExpr("item_id", "nvl(genre, '(none)') AS genre", "name", "release_year")
    )


def top_movies_by_genre(
    spark: SparkSession, data_dir: str, *, n: int = 10, min_raters: int = 20
) -> DataFrame:
    """Return the ``n`` top-rated movies per genre among those with at least ``min_raters``."""
    data = Dataset(spark, data_dir)
    item_means = _compute_item_means(data).filter(col("n_users") >= min_raters)
    item_means = item_means.select(
        "item_id", "n_users", round_score("cell_mean").alias("mean_rating")
    )
    candidates = explode_genres(item_means.join(data.movies(), "item_id"))
    return top_per_group(
        candidates, ["genre"], [desc("mean_rating"), "item_id"], n
    ).select("genre", "rank", "item_id", "title", "n_users", "mean_rating")


def demographic_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each genre's ratings by gender, age band and occupation, and across all users."""
    data = Dataset(spark, data_dir)
    genres = data.movies().select("item_id", parse_genres("genres").alias("genres"))
    hot_keys = HotKeys.of(filter_valid_ratings(data.ratings()), "item_id")
    demographic_totals = (
        salted_join(aggregate_cells(data.ratings()), genres, ["item_id"], hot_keys)
        .select("user_id", explode("genres").alias("genre"), "rating")
        .groupBy("user_id", "genre")
        .agg(count("*").alias("cells"), F.sum("rating").alias("stars"))
        .join(data.user_profiles(), "user_id", "left")
        .groupBy("genre", *_ATTRIBUTES)
        .agg(
            count("*").alias("users"),
            F.sum("cells").alias("cells"),
            F.sum("stars").alias("stars"),
        )
    )
    map_entries = ", ".join(
        f"'{name}', nvl(string({name}), 'unknown')" for name in _ATTRIBUTES
    )
    return (
        demographic_totals.selectExpr(
            "*", f"explode(map('all', 'all', {map_entries})) AS (attribute, value)"
        )
        .groupBy("genre", "attribute", "value")
        .agg(
            F.expr("sum(users) AS n_users"),
            F.expr("sum(cells) AS n_cells"),
            F.expr("sum(stars) / sum(cells) AS mean_rating"),
        )
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's rating activity and flag whether they meet the minimum movie count."""
    data = Dataset(spark, data_dir)
    valid_ts = when(is_valid_timestamp(), col("ts"))
    activity = (
        filter_valid_ratings(data.ratings())
        .groupBy("user_id")
        .agg(
            count("*").alias("n_ratings"),
            count_distinct("item_id").alias("n_movies"),
            avg("rating").alias("mean_rating"),
            F.min(valid_ts).alias("first_ts"),
            F.max(valid_ts).alias("last_ts"),
        )
    )
    profiles = data.user_profiles().selectExpr("user_id", "true AS has_profile")
    return (
        activity.join(profiles, "user_id", "full")
        .fillna({"n_ratings": 0, "n_movies": 0, "has_profile": False})
        .withColumn("enough", col("n_movies") >= MIN_MOVIES_PER_USER)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, movies and cells per UTC month and overall, for sizing a run.

    Only fixed-size HyperLogLog sketches are shuffled. Monthly sketches are merged for the totals.
    """
    distinct_exprs = {
        "n_users": "user_id",
        "n_movies": "item_id",
        "n_cells": "xxhash64(user_id, item_id)",
    }
    sketch_exprs = [
        f"hll_sketch_agg({expr}, {_SKETCH_BITS}) AS {name}"
        for name, expr in distinct_exprs.items()
    ]
    monthly_sketches = (
        filter_valid_ratings(Dataset(spark, data_dir).ratings())
        .groupBy(when(is_valid_timestamp(), month_start()).alias("month"))
        .agg(count("*").alias("n_ratings"), *map(F.expr, sketch_exprs))
        .selectExpr(
            "nvl(left(string(month), 7), 'unknown') AS period",
            "n_ratings",
            *distinct_exprs,
        )
    )
    overall_sketches = monthly_sketches.selectExpr(
        "'all'",
        "nvl(sum(n_ratings), 0)",
        *(f"hll_union_agg({name})" for name in distinct_exprs),
    )
    estimates = {name: hll_sketch_estimate(name) for name in distinct_exprs}
    return monthly_sketches.union(overall_sketches).withColumns(estimates)


def approx_activity_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99, 100),
) -> DataFrame:
    """Estimate quantiles of movies per user and raters per movie, to assess skew and thresholds."""
    cells = (
        filter_valid_ratings(Dataset(spark, data_dir).ratings())
        .select(*CELL_KEY)
        .distinct()
    )
    quantiles = percentile_approx(
        "count", [percentile / 100 for percentile in percentiles]
    )
    return (
        stack_axes(cells)
        .groupBy("axis", "id")
        .count()
        .groupBy("axis")
        .agg(map_from_arrays(lit(list(percentiles)), quantiles).alias("degrees"))
        .select("axis", explode("degrees").alias("percentile", "degree"))
    )
