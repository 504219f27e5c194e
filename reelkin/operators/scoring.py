"""Candidate scoring and ranking.

=================  ==========================================================================
``mean``           mean of all the candidate's ratings, including repeat ratings
``pearson``        sum of correlations with each seen movie, over common raters
``cosine``         sum of cosine similarities with each seen movie
``pearson_filled`` sum of correlations with each seen movie, over all users (unrated as zero)
``euclidean``      sum of distances to each seen movie (unrated as zero); lower is better
=================  ==========================================================================

Undefined terms count as 0. ``candidates`` is read more than once, so it should be materialized.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from reelkin.functions import measures, sparse
from reelkin.operators.matrix import CELL_KEY, RatingMatrix
from reelkin.operators.pairs import (
    pair_key,
    pairs_suit_blocks,
    join_item_values,
    join_pair_aggregates,
    add_pair_hash,
)
from reelkin.operators.similarity import compute_vector_totals
from reelkin.plans.blocks import compute_block_product, should_use_blocks
from reelkin.plans.parallel import repartition_for_output
from reelkin.plans.ranking import Order, top_per_group
from reelkin.plans.skew import HotKeys

ZERO_FILLED_METRICS = ("euclidean", "cosine", "pearson_filled")
METRICS = ("mean", "pearson", *ZERO_FILLED_METRICS)


def _build_score_terms(
    matrix: RatingMatrix, candidates: DataFrame, n: int, seen: DataFrame
) -> DataFrame:
    terms = matrix.with_each_cell(
        candidates, seen.withColumnRenamed("item_id", "seen_item_id"), n
    )
    return terms.select("*", *pair_key("item_id", "seen_item_id"))


def _find_hot_pairs(
    matrix: RatingMatrix, candidates: DataFrame, n_candidates: int
) -> HotKeys | None:
    """Find the movie pairs needed by enough users to skew the join.

    Each of those users has seen one of the two movies, so only hot movies have to be counted.
    """
    items = matrix.items
    if not items.n_hot or n_candidates <= items.rows_per_part:
        return None
    hot_movies = items.sizes.filter(f"size > {items.rows_per_part}")
    seen = items.look_up(matrix.seen, hot_movies, "left_semi", items.n_hot)
    return HotKeys.of(
        add_pair_hash(_build_score_terms(matrix, candidates, n_candidates, seen)),
        "pair",
    )


def join_candidates_to_history(
    matrix: RatingMatrix,
    candidates: DataFrame,
    *aggregates: Column,
    seen: DataFrame | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Join each candidate to every ``seen_item_id`` of its user, adding that pair's aggregates.

    Each movie pair is aggregated once, however many users need it, and its aggregates are null if
    it has no common rater. ``only`` is an optional filter on the aggregates. Pass ``seen`` to
    include extra columns from the history cells.
    """
    n_candidates = candidates.count()
    return join_pair_aggregates(
        matrix,
        _build_score_terms(
            matrix, candidates, n_candidates, matrix.seen if seen is None else seen
        ),
        *aggregates,
        only=only,
        expected=n_candidates * matrix.users.mean_size,
        hot=_find_hot_pairs(matrix, candidates, n_candidates),
    )


def _join_vector_totals(
    matrix: RatingMatrix, rows: DataFrame, suffix: str
) -> DataFrame:
    totals = compute_vector_totals(matrix)
    rename_map = {name: f"{name}_{suffix}" for name in totals.columns[1:]}
    return matrix.items.look_up(rows, totals.withColumnsRenamed(rename_map))


def _build_zero_filled_metrics(matrix: RatingMatrix, dot: str) -> dict[str, Column]:
    return {
        "euclidean": measures.euclidean(dot),
        "cosine": measures.cosine(dot),
        "pearson_filled": measures.pearson_filled(matrix.users.count, dot),
    }


def _compute_baseline_terms(
    matrix: RatingMatrix, candidates: DataFrame, metrics: list[str]
) -> DataFrame:
    """Compute score terms assuming no pair has a common rater, which is true of most pairs.

    These terms are never shuffled, and only distances need one per pair. Cosines are 0, and a
    zero-filled correlation is a product of per-movie factors, so one sum per user covers all of
    that user's candidates.
    """
    terms = candidates.withColumns(
        {name: lit(None).cast("double") for name in METRICS[1:]}
    )
    candidate_totals = _join_vector_totals(matrix, candidates, "a")
    seen_totals = _join_vector_totals(matrix, matrix.seen, "b")
    if "euclidean" in metrics:
        pairs = matrix.with_each_cell(
            candidate_totals, seen_totals.drop("item_id"), candidates.count()
        )
        distances = pairs.select(
            *candidates.columns, measures.euclidean("0").alias("euclidean")
        )
        terms = terms.unionByName(distances, allowMissingColumns=True)
    if "pearson_filled" in metrics:
        factor_sums = seen_totals.groupBy("user_id").agg(
            expr("sum(total_b / sqrt(scatter_b)) AS factors")
        )
        correlations = matrix.users.look_up(candidate_totals, factor_sums).selectExpr(
            *candidates.columns,
            "-total_a / sqrt(scatter_a) * factors AS pearson_filled",
        )
        terms = terms.unionByName(correlations, allowMissingColumns=True)
    return terms


def _compute_correction_terms(
    matrix: RatingMatrix, candidates: DataFrame, metrics: list[str]
) -> DataFrame:
    """Compute corrections to the baseline terms for pairs that have a common rater."""
    pearson_aggs = [measures.pearson().alias("pearson")] if "pearson" in metrics else []
    if metrics == ["pearson"]:
        return join_candidates_to_history(
            matrix, candidates, *pearson_aggs, only=isnotnull("pearson")
        )
    co_rated = join_candidates_to_history(
        matrix, candidates, measures.dot_product(), *pearson_aggs, only=isnotnull("dot")
    )
    actual = _build_zero_filled_metrics(matrix, "dot")
    baseline = _build_zero_filled_metrics(matrix, "0")
    corrections = {
        name: actual[name] - baseline[name] for name in metrics if name in actual
    }
    return join_item_values(
        matrix, co_rated, compute_vector_totals(matrix)
    ).withColumns(corrections)


def _candidates_fit_blocks(matrix: RatingMatrix, candidates: DataFrame) -> bool:
    """Check that a movie's block can also hold every user for whom it is a candidate."""
    if should_use_blocks(matrix.spark, matrix.n_cells, matrix.users.count):
        return True
    max_users_per_item = (
        candidates.groupBy("item_id").count().agg(F.max("count")).first()[0]
    )
    return should_use_blocks(matrix.spark, matrix.n_cells, max_users_per_item or 0)


def _sum_terms_in_blocks(
    matrix: RatingMatrix, candidates: DataFrame, metrics: list[str]
) -> DataFrame:
    """Sum the score terms with a block matrix product.

    A block of seen movies holds both their raters and the user histories, so individual terms are
    never shuffled. Partial sums and candidates are partitioned together by user, so ranking needs
    no further shuffle.
    """
    n_candidates = candidates.count()
    candidate_cells = candidates.selectExpr("item_id", "user_id", "0D")
    kernel_kwargs = {
        "metrics": metrics,
        "n_users": matrix.users.count,
        "noise": measures.VARIANCE_EPSILON,
    }
    metrics_ddl = ", ".join(f"{metric} DOUBLE" for metric in metrics)
    # With few candidates the blocks are mostly ratings, so they can be reused as the right side.
    reuse_blocks = 2 * n_candidates <= matrix.n_cells
    add_column_totals = partial(sparse.with_column_totals, n_users=matrix.users.count)
    partial_sums = compute_block_product(
        matrix.cells.select("item_id", "user_id", "rating").union(candidate_cells),
        None if reuse_blocks else matrix.cells.select(*CELL_KEY, "rating"),
        (matrix.n_cells + n_candidates, matrix.n_cells),
        partial(sparse.summed_measures, **kernel_kwargs),
        f"user_id BIGINT, item_id BIGINT, n_terms BIGINT, {metrics_ddl}",
        keep=(sparse.rows_with_a_zero, sparse.nonzero_cells if reuse_blocks else None),
        describe_others=dict if set(metrics) == {"pearson"} else add_column_totals,
    )
    sum_columns = [*metrics, "n_terms"]
    rows = candidates.withColumn("offered", lit(True))
    rows = rows.unionByName(partial_sums, allowMissingColumns=True)
    rows = repartition_for_output(
        rows, 2 * n_candidates, *(CELL_KEY if matrix.users.n_hot else ["user_id"])
    )
    sums = (
        F.sum(name).over(Window.partitionBy(*CELL_KEY)).alias(name)
        for name in sum_columns
    )
    scored = rows.select(*candidates.columns, "offered", *sums).filter("offered")
    return scored.drop("offered").fillna(0, sum_columns)


def _sum_terms_by_join(
    matrix: RatingMatrix, candidates: DataFrame, metrics: list[str]
) -> DataFrame:
    if pairs_suit_blocks(matrix) and _candidates_fit_blocks(matrix, candidates):
        return _sum_terms_in_blocks(matrix, candidates, metrics)
    sums = (expr(f"nvl(sum({metric}), 0D) AS {metric}") for metric in metrics)
    return (
        _compute_baseline_terms(matrix, candidates, metrics)
        .unionByName(
            _compute_correction_terms(matrix, candidates, metrics),
            allowMissingColumns=True,
        )
        .groupBy(*candidates.columns)
        .agg(*sums, expr("count(pearson) AS n_terms"))
    )


def score_candidates(
    matrix: RatingMatrix, candidates: DataFrame, *metrics: str
) -> DataFrame:
    """Return one row per candidate and ``metric`` with its ``score``, computed in a single pass.

    With ``pearson``, ``n_terms`` is the number of defined correlations.
    """
    if not metrics or not set(metrics) <= set(METRICS):
        raise ValueError(f"Metrics must be among {METRICS}, not {metrics}.")
    scored = candidates
    if pairwise_metrics := [metric for metric in metrics if metric != "mean"]:
        scored = _sum_terms_by_join(matrix, candidates, pairwise_metrics)
    if "mean" in metrics:
        means = matrix.items.totals.selectExpr("item_id", "mean_rating AS mean")
        scored = matrix.items.look_up(scored, means)
    stack_args = ", ".join(f"'{metric}', {metric}" for metric in metrics)
    scored = scored.selectExpr(
        "*", f"stack({len(metrics)}, {stack_args}) AS (metric, score)"
    )
    return scored.drop(*metrics).withColumn("score", measures.round_score("score"))


def _score_ordering() -> Order:
    return [expr("if(metric = 'euclidean', score, -score)"), "item_id"]


def select_top_candidates(scores: DataFrame, n: int = 1) -> DataFrame:
    """Return the top ``n`` candidates per user and metric, breaking ties by lowest movie id."""
    return top_per_group(scores, ["user_id", "metric"], _score_ordering(), n)


def rank_candidates(matrix: RatingMatrix, scores: DataFrame) -> DataFrame:
    """Return all candidates with their ``rank`` per user and metric."""
    ranked = matrix.rank_per_user(scores, _score_ordering(), by=["metric"])
    return ranked.withColumn("rank", col("rank").cast("int")).drop("group_size")
