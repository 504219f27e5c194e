"""Profile groups of users by demographics and genre preferences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from reelkin.functions.sparse import commonest_columns
from reelkin.functions.titles import parse_genres
from reelkin.operators.matrix import RatingMatrix
from reelkin.plans.blocks import (
    estimate_block_count,
    partition_into_blocks,
    map_block_pairs,
    should_use_blocks,
)
from reelkin.plans.ranking import add_row_index
from reelkin.plans.scratch import materialize, materialize_with_count
from reelkin.plans.skew import measure_size_in_rows, look_up
from reelkin.sources import schemas


def _decode_label(code_column: str, labels: dict[int, str]) -> Column:
    label_map = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return try_element_at(label_map, code_column)


def _explode_genre_lists(genre_lists: DataFrame, key: str) -> DataFrame:
    exploded = genre_lists.select(key, explode_outer("genres").alias("genre"))
    return exploded.fillna("(none)", "genre")


def _find_favourite_genres_in_blocks(
    matrix: RatingMatrix, genre_lists: DataFrame
) -> DataFrame:
    """Count genres locally in each user block, encoding them by their index in name order."""
    item_genres, n_item_genres = materialize_with_count(
        _explode_genre_lists(genre_lists, "item_id").dropna()
    )
    genre_index, _ = add_row_index(item_genres.select("genre").distinct(), ["genre"])
    index_size = measure_size_in_rows(genre_index, "genre")
    cells = look_up(item_genres, genre_index, "genre", index_size).selectExpr(
        "item_id", "position", "1"
    )
    genre_blocks = materialize(
        partition_into_blocks(cells, estimate_block_count(matrix.spark, n_item_genres))
    ).coalesce(1)
    schema = "user_id BIGINT, position BIGINT"
    favourites = materialize(
        map_block_pairs(matrix.user_blocks, genre_blocks, commonest_columns, schema)
    )
    return look_up(favourites, genre_index, "position", index_size).select(
        "user_id", "genre"
    )


def find_favourite_genres(matrix: RatingMatrix, movies: DataFrame) -> DataFrame:
    """Return ``(user_id, genre)`` with each user's most frequent genre, breaking ties by name.

    Only rated movies that appear in ``movies`` are counted.
    """
    genre_lists = movies.select("item_id", parse_genres("genres").alias("genres"))
    if should_use_blocks(matrix.spark, matrix.n_cells, matrix.users.largest):
        return _find_favourite_genres_in_blocks(matrix, genre_lists)
    seen = matrix.items.look_up(
        matrix.seen, genre_lists, n_values=measure_size_in_rows(movies, "genres")
    )
    return (
        _explode_genre_lists(seen, "user_id")
        .groupBy("user_id", "genre")
        .count()
        .groupBy("user_id")
        .agg(expr("min(struct(-count, genre)).genre AS genre"))
    )


def decode_user_attributes(profiles: DataFrame) -> DataFrame:
    """Return ``(user_id, gender, age, occupation)`` as labels, with null for unknown codes."""
    return profiles.select(
        "user_id",
        when(col("gender").isin(*schemas.GENDERS), col("gender")).alias("gender"),
        _decode_label("age", schemas.AGE_BANDS).alias("age"),
        _decode_label("occupation", dict(enumerate(schemas.OCCUPATIONS))).alias(
            "occupation"
        ),
    )


def describe_clusters(members: DataFrame, *attributes: str) -> DataFrame:
    """Return ``(cluster_id, attribute, value, n_users, share, lift)``, given one row per member.

    ``lift`` is the value's share of the cluster divided by its share of all members. Null values
    are reported as 'unknown'.
    """
    counts, n_counts = materialize_with_count(
        members.unpivot("cluster_id", list(attributes), "attribute", "value")
        .groupBy(
            "cluster_id",
            expr("struct(attribute, nvl(value, 'unknown') AS value) AS trait"),
        )
        .agg(count("*").alias("n_users"))
    )
    member_count = F.sum("n_users") / len(attributes)
    total_members = counts.agg(member_count).first()[0] or 0
    cluster_sizes = counts.groupBy("cluster_id").agg(member_count.alias("members"))
    value_totals = counts.groupBy("trait").agg(F.sum("n_users").alias("holders"))
    joined = look_up(
        look_up(counts, cluster_sizes, "cluster_id", n_counts),
        value_totals,
        "trait",
        n_counts,
    )
    return joined.selectExpr(
        "cluster_id",
        "trait.*",
        "n_users",
        "n_users / members AS share",
        f"n_users / members * {total_members}D / holders AS lift",
    )
