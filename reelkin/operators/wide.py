"""Wide-format exports of the rating matrix. No recommender depends on them."""

import math
from collections.abc import Mapping

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    udf,
    when,
)

from reelkin.operators.matrix import CELL_KEY, RatingMatrix, filter_valid_ratings
from reelkin.plans.parallel import repartition_for_output, estimate_task_count
from reelkin.plans.ranking import add_row_index
from reelkin.plans.scratch import materialize, materialize_with_count
from reelkin.plans.skew import look_up

# The requested movie ids are grouped into arrays of about this length.
_MOVIES_PER_BLOCK = 1024

# Writing this many CSV fields takes about as long as processing one row.
_FIELDS_PER_ROW = 20

# Maps each output column name to its movie id, or None if it has no matching movie.
Columns = Mapping[str, int | None]


def pivot_ratings(ratings: DataFrame, columns: Columns) -> DataFrame:
    """Pivot to one row per user with their mean rating of each column's movie, null if unrated."""
    means = (
        avg(when(col("item_id") == item_id, col("rating"))).alias(name)
        for name, item_id in columns.items()
    )
    return filter_valid_ratings(ratings).groupBy("user_id").agg(*means)


def pivot_counts(ratings: DataFrame, columns: Columns) -> DataFrame:
    """Pivot to one row per user with their rating count for each column's movie and in total."""
    counts = (
        count_if(col("item_id") == item_id).alias(name)
        for name, item_id in columns.items()
    )
    return (
        filter_valid_ratings(ratings)
        .groupBy("user_id")
        .agg(*counts, count("*").alias("n_total"))
    )


def build_seen_flags(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, seen)`` with a 1 or 0 for every user and each of the ``movies``.

    Rows for unseen movies are generated only after the last shuffle.
    """
    movies, n_movies = materialize_with_count(movies.select("item_id").distinct())
    n_blocks = max(1, math.ceil(n_movies / _MOVIES_PER_BLOCK))
    movies = movies.withColumn("block", expr(f"pmod(hash(item_id), {n_blocks})"))
    blocks = movies.groupBy("block").agg(collect_list("item_id").alias("listed"))

    cells = filter_valid_ratings(ratings).select(*CELL_KEY)
    users = cells.select("user_id").distinct()
    rated_by_block = (
        users.withColumn("block", expr(f"explode(sequence(0, {n_blocks - 1}))"))
        .unionByName(
            look_up(cells, movies, "item_id", n_movies), allowMissingColumns=True
        )
        .groupBy("user_id", "block")
        .agg(collect_set("item_id").alias("rated"))
    )
    return (
        look_up(rated_by_block, blocks, "block", n_movies)
        .selectExpr("user_id", "posexplode(array(array_except(listed, rated), rated))")
        .selectExpr("user_id", "explode(col) AS item_id", "pos AS seen")
    )


def build_item_index(matrix: RatingMatrix) -> DataFrame:
    """Return a materialized ``(item_id, size, position)`` index of movies in ascending id order."""
    return materialize(add_row_index(matrix.items.sizes, ["item_id"])[0])


def _collect_cells_per_user(
    matrix: RatingMatrix, cells: DataFrame, *fields: str
) -> DataFrame:
    """Collect each user's ``cells`` into a sorted array, bounded in length by the catalogue size."""
    sorted_cells = expr(
        f"sort_array(collect_list(struct({', '.join(fields)}))) AS cells"
    )
    return (
        repartition_for_output(cells, matrix.n_cells, "user_id")
        .groupBy("user_id")
        .agg(sorted_cells)
    )


def build_sparse_rows(matrix: RatingMatrix) -> DataFrame:
    """Return each user's matrix row in sparse form as ``(user_id, item_ids, ratings, counts)``."""
    return _collect_cells_per_user(
        matrix, matrix.cells, "item_id", "rating", "n"
    ).selectExpr(
        "user_id",
        "cells.item_id AS item_ids",
        "cells.rating AS ratings",
        "cells.n AS counts",
    )


def build_sparse_vectors(matrix: RatingMatrix, item_index: DataFrame) -> DataFrame:
    """Return each user's rating counts as a sparse vector: ``(user_id, size, positions, values)``."""
    cells = matrix.items.look_up(matrix.cells, item_index.select("item_id", "position"))
    return _collect_cells_per_user(
        matrix, cells, "position", "double(n) AS value"
    ).selectExpr(
        "user_id",
        f"{matrix.items.count}L AS size",
        "cells.position AS positions",
        "cells.value AS values",
    )


def to_ml_features(vectors: DataFrame, binary: bool = False) -> DataFrame:
    """Convert ``build_sparse_vectors`` output to ``(user_id, features)`` for ``pyspark.ml``.

    If ``binary`` is set, features are 0 or 1 instead of counts.
    """
    to_sparse_vector = udf(
        lambda size, indices, values: SparseVector(size, indices, values), VectorUDT()
    )
    values = array_repeat(lit(1.0), F.size("values")) if binary else col("values")
    return vectors.select(
        "user_id", to_sparse_vector("size", "positions", values).alias("features")
    )


def build_csv_sheet_rows(
    matrix: RatingMatrix, item_index: DataFrame, width: int
) -> DataFrame:
    """Render the full matrix as CSV lines, returning ``(sheet, part, ratings, counts)``.

    Each sheet covers ``width`` movies and all users, and is split by user into parts that each
    start with a header. Rows stay sparse until the final projection fills in the empty fields.
    """
    n_items = matrix.items.count
    n_fields = matrix.users.count * matrix.items.count
    n_parts = estimate_task_count(
        matrix.spark, matrix.users.count * min(width, n_items) / _FIELDS_PER_ROW
    )
    item_index = item_index.selectExpr(
        "item_id", f"position div {width} AS sheet", f"int(position % {width}) AS at"
    )
    header_expr = "concat_ws(',', 'user_id', sort_array(collect_list(item_id))::ARRAY<STRING>) AS header"
    headers = item_index.groupBy("sheet").agg(expr(header_expr))
    headers = headers.withColumn("part", expr(f"explode(sequence(0, {n_parts - 1}))"))

    # A sentinel cell after the last column ensures that every user has a line on every sheet.
    sentinel_cells = matrix.users.sizes.selectExpr(
        "user_id", f"explode(sequence(0L, {(n_items - 1) // width})) AS sheet"
    ).withColumn("at", expr(f"int(least({width}, {n_items} - sheet * {width}))"))
    lines = materialize(
        matrix.items.look_up(matrix.cells, item_index)
        .unionByName(sentinel_cells, allowMissingColumns=True)
        .groupBy("user_id", "sheet")
        .agg(expr("sort_array(collect_list(struct(at, rating, n))) AS cells"))
        .withColumn("part", expr(f"pmod(hash(user_id), {n_parts})"))
        .unionByName(headers, allowMissingColumns=True)
    )

    def build_line_expr(value_field: str, fill_value: str) -> str:
        gap_length = "cell.at - if(i = 0, 0, cells[i - 1].at + 1)"
        fields = f"repeat(',{fill_value}', {gap_length}) || nvl(',' || cell.{value_field}, '')"
        return f"nvl(header, user_id || array_join(transform(cells, (cell, i) -> {fields}), ''))"

    return (
        repartition_for_output(lines, n_fields / _FIELDS_PER_ROW, "sheet", "part")
        .sortWithinPartitions("sheet", "part", "user_id")
        .selectExpr(
            "sheet",
            "part",
            f"{build_line_expr('rating', '')} ratings",
            f"{build_line_expr('n', '0')} counts",
        )
    )
