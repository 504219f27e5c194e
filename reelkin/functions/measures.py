"""Similarity and distance measures between the rating vectors of two movies.

The aggregates expect one row per common rater, with the two movies' values as ``x`` and ``y`` in
either order. The zero-filled measures need only the dot product and per-movie totals, so the
implicit zeros for unrated movies are never materialised.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, floor, rint, sqrt, when

SCORE_DECIMALS = 6
METRIC_DECIMALS = 9

# Merging partial variances of equal values leaves floating-point error near 1e-31 instead of zero.
VARIANCE_EPSILON = 1e-24


def round_score(value: Column | str) -> Column:
    """Round a score before comparison, so that summation order does not affect tie-breaking.

    Decimal arithmetic is slow, so it is only used for huge values and those near a rounding tie.
    """
    scale = 10.0**SCORE_DECIMALS
    scaled = (col(value) if isinstance(value, str) else value) * scale
    is_safe = (F.abs(scaled) < 1e12) & (F.abs(scaled - rint(scaled)) < 0.499)
    # Adding zero normalises -0.0 to 0.0.
    return when(is_safe, rint(scaled) / scale + 0.0).otherwise(
        F.round(value, SCORE_DECIMALS)
    )


def round_unit_score(value: Column) -> Column:
    """Round a score in [0, 1] like ``round_score``, without the cost of decimal arithmetic."""
    scale = 10.0**SCORE_DECIMALS
    return floor(value * scale + 0.5) / scale


def round_metric(value: Column | str) -> Column:
    """Round a reported metric to drop the trailing digits that depend on summation order."""
    return F.round(value, METRIC_DECIMALS)


def count_common_raters() -> Column:
    return expr("count(*) AS n_common")


def dot_product() -> Column:
    return expr("sum(x * y) AS dot")


def pearson() -> Column:
    """Compute Pearson correlation over common raters; null for one rater or zero variance.

    The built-in ``corr`` raises an error in ANSI mode if either column has zero variance.
    """
    return expr(
        f"""CASE WHEN var_pop(x) > {VARIANCE_EPSILON} AND var_pop(y) > {VARIANCE_EPSILON}
            THEN greatest(-1D, least(1D, covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y))))
            END AS corr"""
    )


def cosine(dot_col: str = "dot") -> Column:
    """Compute cosine similarity from the dot product and both movies' ``squares``."""
    return expr(f"{dot_col} / sqrt(squares_a * squares_b)")


def euclidean(dot_col: str = "dot") -> Column:
    """Compute Euclidean distance over all users from the dot product and both ``squares``."""
    return expr(f"sqrt(greatest(squares_a + squares_b - 2 * {dot_col}, 0D))")


def pearson_filled(n_users: int, dot_col: str = "dot") -> Column:
    """Compute Pearson correlation over all users, treating missing ratings as zero.

    Uses the dot product and both movies' ``total`` and ``scatter``.
    """
    return expr(
        f"({n_users} * {dot_col} - total_a * total_b) / sqrt(scatter_a * scatter_b)"
    )


def root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))
