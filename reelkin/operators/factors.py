"""Latent factor models trained with Spark ML's alternating least squares (ALS)."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from reelkin.operators.matrix import CELL_KEY, Axis, RatingMatrix, filter_users
from reelkin.operators.peers import DEFAULT_SEED
from reelkin.operators.vector_search import (
    dot,
    find_top_dot_products,
    length,
    approximate_top_dot_products,
)
from reelkin.plans.parallel import run_concurrently, estimate_task_count
from reelkin.plans.ranking import top_per_group, add_row_index
from reelkin.plans.scratch import materialize
from reelkin.settings import ROWS_PER_TASK
from reelkin.sources.output import Output

# Spark ML requires user and item ids to be 32-bit integers.
MAX_IDS = 2**32

# Every iteration shuffles a vector to each block that holds one of its cells, so keep the block
# count low. Blocks store cells in primitive arrays, so they fit many times the usual rows per task.
_MIN_BLOCKS, _LOADS_PER_BLOCK = 4, 20


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters.

    ``reg`` is the L2 regularization strength, scaled for each vector by its number of cells. With
    ``implicit`` the model learns which cells exist rather than their ratings, and a seen movie is
    weighted ``1 + confidence`` times as much as an unseen one.
    """

    n_factors: int = 10
    reg: float = 0.1
    iterations: int = 10
    implicit: bool = False
    confidence: float = 10.0
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class FactorModel:
    """Factors ``(user_id, vector)`` and ``(item_id, vector)``, whose dot product is the score."""

    settings: FactorSettings
    user_factors: DataFrame
    item_factors: DataFrame

    def stage(self, output: Output, **results: DataFrame) -> None:
        """Stage the model, its settings and any ``results`` for the next version of ``output``."""
        output.stage(
            user_factors=self.user_factors, item_factors=self.item_factors, **results
        )
        output.note(factor_settings=asdict(self.settings))

    @classmethod
    def load(cls, output: Output) -> "FactorModel":
        settings = FactorSettings(**output.notes["factor_settings"])
        return cls(settings, output.read("user_factors"), output.read("item_factors"))

    def score(self, matrix: RatingMatrix, cells: DataFrame) -> DataFrame:
        """Add the ``score`` of each cell; it is null if the user or the movie is unknown."""
        scored = cells
        for axis, factors in (matrix.items, self.item_factors), (
            matrix.users,
            self.user_factors,
        ):
            vectors = factors.withColumnRenamed("vector", f"{axis.key}_vector")
            scored = axis.look_up(
                scored, vectors, "left", axis.count * self.settings.n_factors
            )
        return scored.select(
            *cells.columns, dot("user_id_vector", "item_id_vector").alias("score")
        )

    def recommend(
        self, matrix: RatingMatrix, n: int, users: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top ``n`` unseen movies as ``(user_id, rank, item_id, score)``.

        Seen movies are excluded during the search for short histories, and by an anti join
        afterwards for long ones.
        """
        queries = (
            self.user_factors.join(filter_users(matrix.users.sizes, users), "user_id")
            .join(matrix.histories.select("user_id", "items"), "user_id", "left")
            .selectExpr(
                "user_id AS query_id",
                "vector",
                f"nvl2(items, 0, size) + {n} AS wanted",
                "nvl(items, array()) AS skipped",
            )
        )
        candidates = find_top_dot_products(
            queries, matrix.users.count, self.item_factors, self.settings.n_factors
        ).withColumnRenamed("query_id", "user_id")
        if matrix.long_cells is not None:
            candidates = candidates.join(matrix.long_cells, CELL_KEY, "left_anti")
        return top_per_group(candidates, ["user_id"], [desc("score"), "item_id"], n)

    def most_similar_items(self, n: int, probes: int = 0) -> DataFrame:
        """Return each movie's ``n`` nearest neighbours by cosine similarity.

        The result is ``(item_id, rank, similar_item_id, cosine)``. If ``probes`` is set, the search
        is approximate and scans only that many partitions of the vector space per movie.
        """
        unit_vectors = self.item_factors.withColumn(
            "length", length("vector")
        ).selectExpr(
            "item_id", "transform(vector, x -> nvl(try_divide(x, length), 0)) AS vector"
        )
        if probes:
            candidates = approximate_top_dot_products(
                materialize(unit_vectors), n + 1, probes, self.settings.n_factors
            )
        else:
            queries = unit_vectors.selectExpr(
                "item_id AS query_id", "vector", f"{n + 1}L AS wanted"
            )
            candidates = find_top_dot_products(
                queries, unit_vectors.count(), unit_vectors, self.settings.n_factors
            )
        candidates = candidates.filter("query_id != item_id").toDF(
            "item_id", "similar_item_id", "cosine"
        )
        return top_per_group(
            candidates, ["item_id"], [desc("cosine"), "similar_item_id"], n
        )


def _assign_int_ids(axis: Axis) -> DataFrame:
    """Map the axis's ids to consecutive 32-bit integers in an ``id`` column."""
    if axis.count > MAX_IDS:
        raise ValueError(
            f"{axis.count} values of {axis.key} are too many for a factor model."
        )
    indexed, _ = add_row_index(
        axis.sizes.select(axis.key), [axis.key], at_most=axis.count
    )
    return indexed.selectExpr(axis.key, f"int(position - {MAX_IDS // 2}) AS id")


class FactorTrainer:
    """Fits ALS models to a matrix, mapping its 64-bit ids to 32 bits once for all fits."""

    def __init__(self, matrix: RatingMatrix):
        self.matrix = matrix
        self._users, self._items = run_concurrently(
            matrix.spark,
            lambda: _assign_int_ids(matrix.users),
            lambda: _assign_int_ids(matrix.items),
        )
        cells = matrix.users.look_up(
            matrix.cells, self._users.withColumnRenamed("id", "user")
        )
        cells = matrix.items.look_up(cells, self._items.withColumnRenamed("id", "item"))
        self._cells = materialize(
            cells.selectExpr("user", "item", "float(rating) AS rating")
        )

    @property
    def n_blocks(self) -> int:
        spark = self.matrix.spark
        n_cells = self.matrix.n_cells
        required_blocks = math.ceil(
            n_cells / (_LOADS_PER_BLOCK * ROWS_PER_TASK.of(spark))
        )
        return min(
            estimate_task_count(spark, n_cells), max(_MIN_BLOCKS, required_blocks)
        )

    def fit_each(self, param_grid: Sequence[FactorSettings]) -> list[FactorModel]:
        """Fit one model per entry in ``param_grid``.

        Each fit copies the cells, so concurrency is limited to what is needed to use all cores.
        """
        spark = self.matrix.spark
        max_concurrency = math.ceil(
            spark.sparkContext.defaultParallelism / self.n_blocks
        )
        batches = batched(
            (partial(self.fit, settings) for settings in param_grid), max_concurrency
        )
        return [model for batch in batches for model in run_concurrently(spark, *batch)]

    def fit(self, settings: FactorSettings) -> FactorModel:
        if not self.matrix.n_cells:
            null_vector = "CAST(NULL AS ARRAY<FLOAT>) AS vector"
            users, items = (
                self.matrix.cells.selectExpr(key, null_vector) for key in CELL_KEY
            )
            return FactorModel(settings, users, items)
        cells = (
            self._cells.withColumn("rating", lit(1.0))
            if settings.implicit
            else self._cells
        )
        model = ALS(
            rank=settings.n_factors,
            regParam=settings.reg,
            maxIter=settings.iterations,
            implicitPrefs=settings.implicit,
            alpha=settings.confidence,
            seed=settings.seed,
            numUserBlocks=self.n_blocks,
            numItemBlocks=self.n_blocks,
            # Spark ML only cleans up shuffle files from earlier iterations at a checkpoint.
            checkpointInterval=2,
        ).fit(cells)

        def materialize_factors(factors: DataFrame, id_mapping: DataFrame) -> DataFrame:
            joined = id_mapping.join(
                factors.withColumnRenamed("features", "vector"), "id"
            )
            return materialize(joined.drop("id"))

        user_factors, item_factors = run_concurrently(
            self.matrix.spark,
            lambda: materialize_factors(model.userFactors, self._users),
            lambda: materialize_factors(model.itemFactors, self._items),
        )
        return FactorModel(settings, user_factors, item_factors)
