"""Incremental updates to user clusters, without refitting the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from reelkin.operators.clustering import (
    DEFAULT_K,
    MAX_ITERATIONS,
    TOLERANCE,
    KMeans,
    compute_cluster_sizes,
    compute_cluster_totals,
    update_centroids,
)
from reelkin.operators.matrix import (
    CELL_KEY,
    RatingMatrix,
    aggregate_cells,
    filter_valid_ratings,
)
from reelkin.operators.peers import DEFAULT_SEED, add_peer_counts
from reelkin.plans.scratch import materialize
from reelkin.plans.skew import look_up
from reelkin.sources.dataset import Dataset
from reelkin.sources.output import BUCKET_COLUMN, Output
from reelkin.streaming.lookups import (
    BatchKeys,
    add_bucket_column,
    build_bucketed_upsert,
)
from reelkin.streaming.runner import process_available_batches


def _merge_changed_cells(output: Output, ratings: DataFrame) -> DataFrame:
    """Aggregate new ``ratings`` into cells and merge them with the matching stored cells.

    Using the stored cells avoids a streaming aggregation, which would duplicate them in its state.
    """
    if "cells" not in output:
        return aggregate_cells(ratings)
    new_cells = materialize(aggregate_cells(ratings))
    stored_cells = (
        BatchKeys(new_cells, "user_id")
        .rows_of(output, "cells")
        .join(new_cells, CELL_KEY, "left_semi")
    )
    return materialize(
        new_cells.unionByName(stored_cells)
        .groupBy(*CELL_KEY)
        .agg(expr("sum(n) AS n"), expr("sum(stars) AS stars"))
        .withColumn("rating", expr("stars / n"))
    )


def _build_retraction_terms(
    output: Output, user_keys: BatchKeys
) -> tuple[DataFrame, DataFrame]:
    """Return the stored cluster totals and sizes, plus negative terms that retract these users."""
    labels = user_keys.rows_of(output, "assignments")
    labeled_cells = look_up(
        user_keys.rows_of(output, "cells"), labels, "user_id", user_keys.count
    )
    totals = output.read("centres").select("cluster_id", "item_id", "total").dropna()
    return (
        totals.union(labeled_cells.selectExpr("cluster_id", "item_id", "double(-n)")),
        output.read("sizes").union(labels.selectExpr("cluster_id", "-1L")),
    )


def _sum_terms(terms: DataFrame) -> DataFrame:
    """Sum the last column, grouped by the other columns, and keep only positive sums."""
    *group_keys, value_col = terms.columns
    return (
        terms.groupBy(*group_keys)
        .agg(F.sum(value_col).alias(value_col))
        .filter(col(value_col) > 0)
    )


def stream_cluster_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    max_passes: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Update ``assignments`` and ``centres`` as ratings arrive, and count each user's peers.

    The model is refitted on every batch until there are enough users for ``k`` clusters. After
    that, only users with new ratings are reassigned to their nearest cluster, and the centroids
    are updated incrementally. Each centroid remains the exact mean of its members.
    """
    output = Output(spark, out_dir)

    def fit_clusters(changed_cells: DataFrame) -> dict:
        output.stage(cells=build_bucketed_upsert("user_id", changed_cells, CELL_KEY))
        matrix = RatingMatrix(output.read("cells").drop(BUCKET_COLUMN))
        fit_result = KMeans(matrix).fit(k, seed, max_passes, tolerance)
        centroids = fit_result.clustering.centres
        labels = fit_result.clustering.labels.select("user_id", "cluster_id")
        output.note(
            n_centres=centroids.select("cluster_id").distinct().count(),
            **fit_result.notes,
        )
        totals = compute_cluster_totals(matrix, labels)
        sizes = compute_cluster_sizes(labels)
        return {
            "assignments": add_bucket_column(labels, "user_id"),
            "centres": update_centroids(centroids, totals, sizes),
            "sizes": _sum_terms(labels.selectExpr("cluster_id", "1L AS members")),
        }

    def update_clusters(changed_cells: DataFrame) -> dict:
        user_keys = BatchKeys(changed_cells, "user_id")
        totals, sizes = _build_retraction_terms(output, user_keys)
        output.stage(cells=build_bucketed_upsert("user_id", changed_cells, CELL_KEY))
        matrix = RatingMatrix(materialize(user_keys.rows_of(output, "cells")))
        centroids = output.read("centres")
        labels = KMeans(matrix).around(centroids).labels.select("user_id", "cluster_id")
        totals = _sum_terms(totals.union(compute_cluster_totals(matrix, labels)))
        sizes = materialize(
            _sum_terms(sizes.union(labels.selectExpr("cluster_id", "1L")))
        )
        return {
            "assignments": build_bucketed_upsert("user_id", labels, ["user_id"]),
            "centres": update_centroids(centroids, totals, broadcast(sizes)),
            "sizes": sizes,
        }

    def compute_changes(batch_df: DataFrame) -> dict:
        changed_cells = _merge_changed_cells(output, batch_df)
        return (
            update_clusters(changed_cells)
            if output.notes.get("n_centres") == k
            else fit_clusters(changed_cells)
        )

    ratings = filter_valid_ratings(Dataset(spark, data_dir).stream("ratings"))
    process_available_batches(
        ratings.select(*CELL_KEY, "rating"), output, compute_changes
    )
    return add_peer_counts(output.read("assignments").drop(BUCKET_COLUMN), k)
