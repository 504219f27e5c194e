"""Estimate baseline item and user biases from ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from reelkin.operators.matrix import CELL_KEY, Axis, RatingMatrix
from reelkin.plans.scratch import materialize, release


def fit_biases(matrix: RatingMatrix, n_iterations: int, damping: float) -> DataFrame:
    """Return ``(axis, id, n, bias)``, each movie's and user's offset from the global mean rating.

    Each iteration fits the item biases to the residuals of the user biases, and then the reverse.
    ``damping`` shrinks a bias towards 0, equivalent to adding that many zero-residual ratings.
    """
    centered = matrix.cells.select(
        *CELL_KEY, (col("rating") - (matrix.mean or 0)).alias("offset")
    )

    def fit_axis(axis: Axis, df: DataFrame) -> DataFrame:
        bias = expr("sum(offset - bias)") / (count("*") + damping)
        return df.groupBy(axis.key).agg(bias.alias("bias"))

    def format_output(axis_name: str, axis: Axis, biases: DataFrame) -> DataFrame:
        with_counts = axis.sizes.join(biases, axis.key)
        return with_counts.selectExpr(
            f"'{axis_name}' AS axis", f"{axis.key} AS id", "size AS n", "bias"
        )

    item_biases = fit_axis(matrix.items, centered.withColumn("bias", lit(0.0)))
    for _ in range(n_iterations - 1):
        user_biases = fit_axis(
            matrix.users, matrix.items.look_up(centered, item_biases)
        )
        previous = item_biases
        item_biases = materialize(
            fit_axis(matrix.items, matrix.users.look_up(centered, user_biases))
        )
        release(previous)
    user_biases = fit_axis(matrix.users, matrix.items.look_up(centered, item_biases))
    return format_output("item", matrix.items, item_biases).union(
        format_output("user", matrix.users, user_biases)
    )
