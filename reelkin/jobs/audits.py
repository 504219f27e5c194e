"""Data quality checks on the input data. They report violations without failing the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    exists,
    explode,
    expr,
    isnan,
    isnull,
    rint,
    when,
)

from reelkin.functions.times import is_valid_timestamp
from reelkin.functions.titles import parse_genres, release_year
from reelkin.operators.catalogue import find_duplicate_movies
from reelkin.operators.matrix import (
    CELL_KEY,
    aggregate_cells,
    validate_matrix_shape,
    filter_valid_ratings,
)
from reelkin.plans.summaries import one_row_per_label
from reelkin.sources.dataset import Dataset
from reelkin.sources.schemas import GENRES, MAX_RATING, MIN_RATING


def matrix_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the matrix's user, movie and row counts with the raw, unfiltered ratings."""
    ratings = Dataset(spark, data_dir).ratings()
    return validate_matrix_shape(ratings, aggregate_cells(ratings))


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that violate each data quality rule. A row can violate several.

    The rules are missing_id, missing_rating, off_scale, not_whole, bad_ts, unknown_movie,
    unknown_user, exact_copy and rated_again. The last two count duplicates, excluding the first
    occurrence.
    """
    dataset = Dataset(spark, data_dir)
    ratings = dataset.ratings()
    rating = col("rating")
    in_range = rating.between(MIN_RATING, MAX_RATING)
    violations = {
        "missing_id": isnull("user_id") | isnull("item_id"),
        "missing_rating": isnull(rating) | isnan(rating),
        "off_scale": ~in_range & ~isnan(rating),
        "not_whole": in_range & (rating != rint(rating)),
        "bad_ts": isnull("ts") | ~is_valid_timestamp(),
    }
    cell_counts = (
        ratings.groupBy(*ratings.columns)
        .count()
        .groupBy(*CELL_KEY)
        .agg(
            *(
                F.sum(when(condition, col("count"))).alias(rule)
                for rule, condition in violations.items()
            ),
            expr("sum(count - 1) AS exact_copy"),
            when(~violations["missing_id"], expr("sum(count) - 1")).alias(
                "rated_again"
            ),
            expr("sum(count) AS total"),
        )
    )

    def count_unmatched(rule: str, join_key: str, reference_df: DataFrame) -> DataFrame:
        counts = (
            ratings.dropna(subset=join_key)
            .groupBy(join_key)
            .agg(count("*").alias(rule))
        )
        return counts.join(reference_df, join_key, "left_anti")

    counts = cell_counts.unionByName(
        count_unmatched("unknown_movie", "item_id", dataset.movies()), True
    )
    counts = counts.unionByName(
        count_unmatched("unknown_user", "user_id", dataset.user_profiles()), True
    )
    rules = [name for name in counts.columns if name not in (*CELL_KEY, "total")]
    sum_expr = "nvl(sum({}), 0)".format
    agg_exprs = {
        rule: {"n_rows": sum_expr(rule), "n_total": sum_expr("total")} for rule in rules
    }
    return one_row_per_label(counts, "rule", agg_exprs)


def audit_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each movie's data quality violations, with its rating count to help prioritize fixes.

    The rules are no_title, no_year, no_genre, unknown_genre, never_rated and not_listed (a rated
    movie that is missing from the catalogue).
    """
    dataset = Dataset(spark, data_dir)
    rating_counts = (
        filter_valid_ratings(dataset.ratings())
        .groupBy("item_id")
        .agg(count("*").alias("n_ratings"))
    )
    movies = dataset.movies().select(
        "item_id",
        expr("trim(nvl(title, '')) AS title"),
        parse_genres("genres").alias("genres"),
    )
    violations = {
        "no_title": col("title") == "",
        "no_year": (col("title") != "") & release_year("title").isNull(),
        "no_genre": array_size("genres") == 0,
        "unknown_genre": exists("genres", lambda genre: ~genre.isin(*GENRES)),
        "never_rated": isnull("n_ratings"),
        "not_listed": isnull("title"),
    }
    failed_rules = array_compact(
        array(*(when(condition, rule) for rule, condition in violations.items()))
    )
    return movies.join(rating_counts, "item_id", "full").select(
        "item_id",
        explode(failed_rules).alias("problem"),
        expr("nvl(n_ratings, 0) AS n_ratings"),
    )


def duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies duplicated under a higher id, ignoring case and spacing and allowing one typo."""
    return find_duplicate_movies(Dataset(spark, data_dir).movies())
