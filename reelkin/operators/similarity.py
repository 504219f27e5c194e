"""Item-item similarity computed from user ratings."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, sqrt, struct

from reelkin.functions import measures, sparse
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.pairs import (
    PAIR_KEY,
    aggregate_all_pairs,
    pair_key,
    pairs_suit_blocks,
    generate_pairs_within_users,
    join_item_values,
    join_pair_aggregates,
)
from reelkin.plans.blocks import compute_block_product
from reelkin.plans.ranking import top_per_group
from reelkin.plans.scratch import materialize

# Approximate number of raters sampled into each movie's sketch.
_SKETCH_SIZE = 32


def compute_vector_totals(matrix: RatingMatrix) -> DataFrame:
    """Compute each movie's ``size, total, squares, scatter`` for the zero-filled measures.

    Scatter is the vector's variance times the squared number of users. It is null for a constant
    vector, whose correlation is undefined.
    """
    n_users = matrix.users.count
    scatter = f"{n_users} * squares - total * total"
    has_variance = f"(size < {n_users} OR varies) AND {scatter} > 0"
    return matrix.items.totals.selectExpr(
        "item_id",
        "size",
        "total",
        "squares",
        f"if({has_variance}, {scatter}, NULL) AS scatter",
    )


def compute_pair_statistics(
    matrix: RatingMatrix, pairs: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add the statistics that ``measures`` needs to distinct ``pairs``, preserving item order.

    Pairs with an unrated movie are dropped. Pairs without a common rater are kept, with 0 for
    ``n_common`` and ``dot``, and null for any ``extra_aggs``.
    """
    keyed = pairs.select(struct(*PAIR_KEY).alias("as_given"), *pair_key(*PAIR_KEY))
    pair_stats = join_pair_aggregates(
        matrix,
        keyed,
        measures.count_common_raters(),
        measures.dot_product(),
        *extra_aggs,
    )
    in_input_order = (
        pair_stats.drop(*PAIR_KEY).select("as_given.*", "*").drop("as_given")
    )
    return join_item_values(
        matrix,
        in_input_order.fillna(0, ["n_common", "dot"]),
        compute_vector_totals(matrix),
    )


def compute_euclidean_distances(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Compute distances over all users (unrated as zero) and over common raters only.

    The first is derived from the second plus the non-overlapping cells, so identical vectors give
    exactly 0.
    """
    pair_stats = compute_pair_statistics(
        matrix,
        pairs,
        expr("sum((x - y) * (x - y)) AS inside"),
        expr("sum(x * x + y * y) AS covered"),
    )
    non_overlap_squares = """if(2 * n_common = size_a + size_b, 0D,
        squares_a + squares_b - coalesce(covered, 0D))"""
    distance_zero = expr(f"sqrt(coalesce(inside, 0D) + {non_overlap_squares})")
    return pair_stats.select(
        *PAIR_KEY,
        "n_common",
        measures.round_metric(distance_zero).alias("distance_zero"),
        measures.round_metric(sqrt("inside")).alias("distance_common"),
    )


def compute_all_correlations(matrix: RatingMatrix) -> DataFrame:
    """Return ``(item_a, item_b, n_common, corr)`` for all pairs with at least two common raters."""
    pair_stats = aggregate_all_pairs(
        matrix, measures.count_common_raters(), measures.pearson()
    )
    return pair_stats.filter("n_common >= 2").withColumn(
        "corr", measures.round_metric("corr")
    )


def _select_top_long_history_cells(normalized: RatingMatrix, n: int) -> DataFrame:
    """Select the cells that can put a movie in another's top ``n`` via one long-history user.

    With a single common rater, the cosine is the product of that user's two cells. Only the user's
    largest values therefore qualify, along with those close enough to tie after rounding.
    """
    lowest_ids = top_per_group(
        normalized.long_cells, ["user_id", "rating"], ["item_id"], n + 1
    )
    lowest_ids = lowest_ids.drop("rank")
    top_cells = top_per_group(
        lowest_ids, ["user_id"], [desc("rating"), "item_id"], n + 1
    )
    thresholds = (
        top_cells.groupBy("user_id")
        .agg(expr("min(rating) AS bar"))
        .join(
            lowest_ids.groupBy("user_id").agg(expr("min(rating) AS lightest")),
            "user_id",
        )
    )
    with_thresholds = normalized.users.look_up(
        lowest_ids, thresholds, n_values=normalized.users.n_hot
    )
    return with_thresholds.filter(
        f"(bar - rating) * lightest <= 1e-{measures.SCORE_DECIMALS}"
    )


def _compute_cosines_in_blocks(matrix: RatingMatrix, n: int) -> DataFrame:
    return compute_block_product(
        matrix.cells.select("item_id", "user_id", "rating"),
        None,
        (matrix.n_cells, matrix.n_cells),
        partial(sparse.highest_cosines, k=n, decimals=measures.SCORE_DECIMALS),
        "item_id BIGINT, similar_item_id BIGINT, n_common BIGINT, cosine DOUBLE",
        describe_others=sparse.with_column_norms,
    )


def _compute_cosines_in_shards(matrix: RatingMatrix, n: int) -> DataFrame:
    normalized = matrix.with_unit_movies()
    single_rater_pairs = None
    if normalized.long_cells is not None:
        single_rater_pairs = generate_pairs_within_users(
            normalized.long_cells, _select_top_long_history_cells(normalized, n)
        )
    pair_stats = aggregate_all_pairs(
        normalized,
        measures.count_common_raters(),
        measures.dot_product(),
        lone_pairs=single_rater_pairs,
    )
    return pair_stats.select(
        expr("stack(2, item_a, item_b, item_b, item_a) AS (item_id, similar_item_id)"),
        "n_common",
        col("dot").alias("cosine"),
    )


def most_similar_items(matrix: RatingMatrix, n: int) -> DataFrame:
    """Find each movie's top ``n`` co-rated movies by cosine, breaking score ties by lowest id.

    Returns ``(item_id, rank, similar_item_id, n_common, cosine, score)``, where ``score`` is the
    rounded ``cosine``. Each task keeps only its local top ``n``, so the full set of pairs is never
    materialized or shuffled.
    """
    compute_cosines = (
        _compute_cosines_in_blocks
        if pairs_suit_blocks(matrix)
        else _compute_cosines_in_shards
    )
    scored = compute_cosines(matrix, n).withColumn(
        "score", measures.round_unit_score(col("cosine"))
    )
    return top_per_group(scored, ["item_id"], [desc("score"), "similar_item_id"], n)


def _build_sketches(normalized: RatingMatrix, seed: int) -> RatingMatrix:
    """Sample each cell with probability proportional to its squared value.

    There is one random draw per user, so different movies tend to sample the same raters (Daliri
    et al., "Sampling Methods for Inner Product Sketching", 2024).
    """
    uniform_hash = f"pmod(xxhash64({seed}L, user_id), {2**53}) / {2**53}"
    sampled_cells = normalized.cells.filter(
        f"{uniform_hash} < {_SKETCH_SIZE} * rating * rating"
    )
    return RatingMatrix(
        materialize(sampled_cells).selectExpr("*", "1L AS n", "rating AS stars")
    )


def find_similar_item_pairs(
    matrix: RatingMatrix, threshold: float, seed: int
) -> DataFrame:
    """Return ``(item_a, item_b, cosine)`` for nearly all pairs at or above a positive ``threshold``.

    Pairs are generated from sketches of bounded size, so their number does not grow with the number
    of raters. The exact cosine is then computed for those whose estimate reaches half the threshold.
    """
    normalized = matrix.with_unit_movies()
    cutoff = threshold / 2
    sketches = _build_sketches(normalized, seed)
    single_rater_pairs = None
    estimator_term = f"x * y / least(1, {_SKETCH_SIZE} * pow(least(x, y), 2))"
    if sketches.long_cells is not None:
        above_cutoff = sketches.long_cells.filter(col("rating") >= cutoff)
        above_sqrt_cutoff = above_cutoff.filter(col("rating") ** 2 >= cutoff)
        single_rater_pairs = generate_pairs_within_users(
            above_cutoff, above_sqrt_cutoff
        ).filter(expr(estimator_term) >= cutoff)
    estimates = aggregate_all_pairs(
        sketches, expr(f"sum({estimator_term}) AS dot"), lone_pairs=single_rater_pairs
    )
    candidate_pairs = materialize(
        estimates.filter(col("dot") >= cutoff).select(*PAIR_KEY)
    )
    similar_pairs = join_pair_aggregates(
        normalized,
        candidate_pairs,
        measures.dot_product(),
        only=col("dot") >= threshold,
    )
    return similar_pairs.select(*PAIR_KEY, measures.round_metric("dot").alias("cosine"))
