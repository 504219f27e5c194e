"""Euclidean k-means on each user's vector of rating counts per movie.

Spark ML holds its centroids as dense arrays in one process, which limits the catalogue size, and it
does not accept initial centroids. Here centroids are a sparse table ``(cluster_id, item_id,
weight)``. That table is broadcast when both it and the matrix are guaranteed to be small. A large
matrix is processed in blocks, and if neither strategy applies the centroids are joined to the
cells. All strategies produce the same labels ``(user_id, cluster_id, sq_distance)``: distances are
compared at 6 decimal places, and ties are broken by the lowest id.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    spark_partition_id,
)

from reelkin.functions.kernels import SparseCentres
from reelkin.functions.measures import round_metric
from reelkin.functions.signatures import set_fingerprint
from reelkin.functions.sparse import (
    PARTITION_PRIME,
    Block,
    BlockCentres,
    update_centres,
    serialize_arrays,
    deserialize_arrays,
)
from reelkin.operators.matrix import RatingMatrix
from reelkin.plans.blocks import (
    estimate_block_count,
    partition_into_blocks,
    map_block_pairs,
    should_use_blocks,
)
from reelkin.plans.parallel import run_concurrently, share, repartition_for_output
from reelkin.plans.scratch import materialize, release
from reelkin.plans.skew import salted_join
from reelkin.settings import BROADCAST_COORDINATES, ROWS_PER_TASK

log = logging.getLogger(__name__)

DEFAULT_K = 100
MAX_ITERATIONS = 100
TOLERANCE = 1e-4

_USER_NORM_EXPR = "sum(double(n) * n) AS own_norm"
_COORDINATE_KEY = ["cluster_id", "item_id"]
_TOTALS_SCHEMA = "cluster_id INT, item_id BIGINT, total DOUBLE, members BIGINT"
_BLOCK_SCHEMA = "block INT, packed BINARY"
_MEMBER_SCHEMA = "user_id BIGINT, cluster_id INT, own_norm DOUBLE, dot DOUBLE, norm DOUBLE, members BIGINT"


def compute_cluster_totals(matrix: RatingMatrix, labels: DataFrame) -> DataFrame:
    """Sum each cluster's vectors into ``(cluster_id, item_id, total)``."""
    labelled = matrix.users.look_up(
        matrix.cells, labels.select("user_id", "cluster_id")
    )
    return labelled.groupBy("cluster_id", "item_id").agg(
        expr("double(sum(n)) AS total")
    )


def compute_cluster_sizes(labels: DataFrame) -> DataFrame:
    """Return ``(cluster_id, members)`` with a broadcast hint, since it has at most k rows."""
    return broadcast(labels.groupBy("cluster_id").agg(expr("count(*) AS members")))


def update_centroids(
    centres: DataFrame, totals: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return each cluster's mean and ``total``. Empty clusters keep their previous centroid."""
    means = totals.join(sizes, "cluster_id")
    means = means.selectExpr(
        "cluster_id", "item_id", "total / members AS weight", "total"
    )
    empty_clusters = centres.join(sizes, "cluster_id", "left_anti")
    return means.union(
        empty_clusters.selectExpr("cluster_id", "item_id", "weight", "NULL")
    )


class _BroadcastClustering:
    """Clustering that broadcasts the centroids so each task can label its users in NumPy."""

    def __init__(self, packed: DataFrame, coordinates: pa.Table):
        self._packed = packed
        self._coordinates = coordinates

    def _shared(self) -> Callable[[], SparseCentres]:
        return share(self._packed.sparkSession, SparseCentres(self._coordinates))

    @property
    def centres(self) -> DataFrame:
        return self._packed.sparkSession.createDataFrame(self._coordinates)

    @cached_property
    def labels(self) -> DataFrame:
        get_centroids = self._shared()

        @arrow_udf("cluster_id INT, sq_distance DOUBLE")
        def find_nearest_centroid(items: pa.Array, counts: pa.Array) -> pa.Array:
            return get_centroids().nearest(items, counts)

        labelled = self._packed.withColumn(
            "nearest", find_nearest_centroid("items", "counts")
        )
        return materialize(labelled.select("user_id", "nearest.*"))

    def advance(self) -> "_BroadcastClustering":
        get_centroids = self._shared()

        def compute_partial_totals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from get_centroids().totals(
                    batch["items"], batch["counts"]
                ).to_batches()

        totals = (
            self._packed.mapInArrow(compute_partial_totals, _TOTALS_SCHEMA)
            .groupBy(*_COORDINATE_KEY)
            .agg(expr("sum(total) AS total"), expr("sum(members) AS members"))
            .toArrow()
        )
        return _BroadcastClustering(self._packed, self._moved_to(totals))

    def farthest_move_from(self, previous: "_BroadcastClustering") -> float:
        negated = previous._coordinates
        negated = negated.set_column(2, "weight", pc.negate(negated["weight"]))
        combined = pa.concat_tables(
            [self._coordinates, negated], promote_options="default"
        )
        deltas = combined.group_by(_COORDINATE_KEY).aggregate([("weight", "sum")])
        return (
            np.bincount(
                deltas["cluster_id"], deltas["weight_sum"].to_numpy() ** 2
            ).max()
            ** 0.5
        )

    def release(self) -> None:
        """Do nothing, since broadcast centroids are not materialized."""

    def _moved_to(self, totals: pa.Table) -> pa.Table:
        sizes = totals.group_by("cluster_id").aggregate([("members", "sum")])
        totals = totals.join(sizes, "cluster_id")
        weights = totals["total"].to_numpy() / totals["members_sum"].to_numpy()
        means = totals.select(["cluster_id", "item_id"]).append_column(
            "weight", [weights]
        )
        empty_clusters = self._coordinates.filter(
            ~pc.field("cluster_id").isin(sizes["cluster_id"])
        )
        return pa.concat_tables([means, empty_clusters], promote_options="default")


class _JoinedClustering:
    """Clustering that joins centroids of any size to the cells on ``item_id``."""

    def __init__(self, matrix: RatingMatrix, centres: DataFrame):
        self._matrix, self.centres = matrix, centres

    @cached_property
    def labels(self) -> DataFrame:
        """Assign each user to the nearest centroid.

        The join only pairs a user with centroids that share a movie. Of the others, only the one
        with the smallest norm can be nearest, so it serves as the fallback.
        """
        norms = self.centres.groupBy("cluster_id").agg(
            expr("sum(weight * weight) AS norm")
        )
        norms = materialize(norms)
        min_norm_row = norms.orderBy(expr("rint(norm * 1e6)"), "cluster_id").first()
        fallback_id, fallback_gap = min_norm_row or (0, 0.0)
        # Append the user's own vector as a centroid with a null id to get its squared norm.
        self_entry = "struct(int(NULL) AS cluster_id, double(n) AS weight)"

        def find_nearest_centroid(cells: DataFrame) -> DataFrame:
            return (
                cells.selectExpr(
                    "*", f"inline(array_append(nvl(weights, array()), {self_entry}))"
                )
                .groupBy("user_id", "cluster_id")
                .agg(expr("sum(n * weight) AS dot"))
                .join(broadcast(norms), "cluster_id", "left")
                .withColumn("gap", coalesce(expr("norm - 2 * dot"), lit(fallback_gap)))
                .withColumn("id", coalesce("cluster_id", lit(fallback_id)))
                .filter(col("gap") <= fallback_gap + 1e-6)
                .groupBy("user_id")
                .agg(
                    expr("min(struct(rint(gap * 1e6), id, gap)) AS best"),
                    expr("max(dot) FILTER (WHERE cluster_id IS NULL) AS own"),
                )
                .selectExpr(
                    "user_id", "best.id AS cluster_id", "best.gap + own AS sq_distance"
                )
            )

        weights_by_item = self.centres.groupBy("item_id").agg(
            expr("collect_list(struct(cluster_id, weight)) AS weights")
        )
        labels = materialize(
            self._matrix.sum_up_per_user(
                weights_by_item, self.centres.count(), find_nearest_centroid
            )
        )
        release(norms)
        return labels

    def advance(self) -> "_JoinedClustering":
        totals = compute_cluster_totals(self._matrix, self.labels)
        sizes = compute_cluster_sizes(self.labels)
        centroids = update_centroids(self.centres, totals, sizes).drop("total")
        return _JoinedClustering(self._matrix, materialize(centroids))

    def farthest_move_from(self, previous: "_JoinedClustering") -> float:
        combined = self.centres.union(
            previous.centres.selectExpr(*_COORDINATE_KEY, "-weight")
        )
        deltas = combined.groupBy(*_COORDINATE_KEY).agg(expr("sum(weight) AS move"))
        shifts = deltas.groupBy("cluster_id").agg(
            expr("sqrt(sum(move * move)) AS length")
        )
        return shifts.agg(F.max("length")).first()[0]

    def release(self) -> None:
        """Release this iteration's materialized tables. Call only after ``advance``."""
        release(self.centres, self.labels)


class _BlockClustering:
    """Block-wise clustering for centroids of any size.

    The centroids are partitioned by movie into ``parts``, which each block of ``users`` reads
    sequentially. An iteration shuffles only the centroids and the partial sums of reassigned users.
    Within ``parts``, a centroid is identified by its index in ``ids``.
    """

    def __init__(
        self,
        users: DataFrame,
        ids: np.ndarray,
        n_partitions: int,
        parts: DataFrame,
        previous_output: DataFrame | None = None,
    ):
        self._users = users
        self._ids = ids
        self._n_parts = n_partitions
        self._parts = parts
        self._last_pass = previous_output

    @classmethod
    def around(
        cls, users: DataFrame, centres: DataFrame, n_partitions: int
    ) -> "_BlockClustering":
        centres = materialize(centres)
        ids = np.sort(
            centres.select("cluster_id").distinct().toArrow()["cluster_id"].to_numpy()
        )
        id_to_index = pa.table({"cluster_id": ids, "place": np.arange(len(ids))})
        indexed = centres.join(
            broadcast(users.sparkSession.createDataFrame(id_to_index)), "cluster_id"
        )
        indexed = indexed.select("item_id", "place", "weight")
        parts = materialize(
            partition_into_blocks(
                indexed, n_partitions, by=f"pmod(down, {PARTITION_PRIME})"
            )
        )
        release(centres)
        return cls(users, ids.astype(np.int32), n_partitions, parts)

    @property
    def centres(self) -> DataFrame:
        ids = self._ids

        def unpack_coordinates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part in (
                Block(deserialize_arrays(blob.as_py()))
                for batch in batches
                for blob in batch[0]
            ):
                cluster_indices = part.columns[part.across]
                weights = (
                    part.values
                    / part.arrays.get("divisors", np.ones(len(ids)))[cluster_indices]
                )
                columns = [ids[cluster_indices], part.rows[part.down], weights]
                yield pa.record_batch(columns, ["cluster_id", "item_id", "weight"])

        schema = "cluster_id INT, item_id BIGINT, weight DOUBLE"
        return self._parts.select("packed").mapInArrow(unpack_coordinates, schema)

    @cached_property
    def labels(self) -> DataFrame:
        ids = self._ids

        def assign_clusters(users: Block, parts: Iterator[dict]) -> Iterator[list]:
            assignments = BlockCentres(users, parts, len(ids)).nearest(
                np.arange(len(users.rows))
            )
            for rows, cluster_indices, distances, _ in assignments:
                yield [users.rows[rows], ids[cluster_indices], distances]

        schema = "user_id BIGINT, cluster_id INT, sq_distance DOUBLE"
        return materialize(
            map_block_pairs(
                self._users, self._parts.coalesce(1), assign_clusters, schema
            )
        )

    @property
    def _known(self) -> DataFrame:
        """The centroid blocks and each user block's previous labels, in a single partition."""
        state = self._parts.select("block", "packed")
        if self._last_pass is not None:
            labels = self._last_pass.filter("block IS NULL")
            state = state.unionByName(labels, allowMissingColumns=True)
        return state.coalesce(1)

    def against_own_clusters(self) -> DataFrame:
        """Return ``_compute_distance_terms`` for these labels, using an extra pass, not joins."""
        ids, updated = self._ids, self.advance()

        def compute_terms(users: Block, parts: Iterator[dict]) -> Iterator[list]:
            labels, *terms = BlockCentres(users, parts, len(ids)).against_own_clusters()
            yield [users.rows, ids[labels], *terms]

        return map_block_pairs(
            self._users, updated._known, compute_terms, _MEMBER_SCHEMA
        )

    def advance(self) -> "_BlockClustering":
        k, n_partitions = len(self._ids), self._n_parts

        def reassign_clusters(users: Block, parts: Iterator[dict]) -> Iterator[list]:
            labels, deltas = BlockCentres(users, parts, k).relabel(n_partitions)
            block_ids = pa.array([None, *range(n_partitions)], pa.int32())
            yield [
                block_ids,
                [serialize_arrays(**arrays) for arrays in (labels, *deltas)],
            ]

        def update_partition(inputs: pa.Table) -> pa.Table:
            part, sq_shifts = update_centres(
                (deserialize_arrays(blob.as_py()) for blob in inputs["packed"]), k
            )
            columns = {
                "packed": [serialize_arrays(**part)],
                "moves": [sq_shifts.astype(float)],
            }
            return pa.table({"block": inputs["block"][:1], **columns})

        parts = self._parts.select("block", "packed")
        output = map_block_pairs(
            self._users, self._known, reassign_clusters, _BLOCK_SCHEMA
        )
        output = materialize(output.withColumn("only_for", spark_partition_id()))
        updated_parts = (
            parts.union(output.filter("block IS NOT NULL").select(parts.columns))
            .repartitionById(n_partitions, "block")
            .groupBy("block")
            .applyInArrow(update_partition, f"{_BLOCK_SCHEMA}, moves ARRAY<DOUBLE>")
        )
        return _BlockClustering(
            self._users, self._ids, n_partitions, materialize(updated_parts), output
        )

    def farthest_move_from(self, previous: "_BlockClustering") -> float:
        """Return the largest centroid shift since ``previous``.

        Each partition recorded its contribution to the squared shifts during ``advance``.
        """
        sq_shifts = self._parts.select("moves").toArrow()["moves"]
        return np.sum(sq_shifts.to_pylist(), axis=0).max() ** 0.5

    def release(self) -> None:
        """Release this iteration's materialized tables. Call only after ``advance``."""
        release(
            *(table for table in (self._parts, self._last_pass) if table is not None)
        )


# Every implementation exposes ``centres`` and the materialized ``labels`` derived from them.
Clustering = _BroadcastClustering | _BlockClustering | _JoinedClustering


@dataclass(frozen=True)
class KMeansResult:
    """A fitted clustering, its iteration count (``passes``) and convergence flag (``settled``)."""

    clustering: Clustering
    passes: int
    settled: bool

    @property
    def notes(self) -> dict:
        return {"passes": self.passes, "settled": self.settled}


class KMeans:
    """Clusters the users of a rating matrix."""

    def __init__(self, matrix: RatingMatrix):
        self.matrix = matrix

    def _can_broadcast(self, k: int, n_coordinates: int = 0) -> bool:
        """Check that the given centroids and any ``k`` cluster means are safe to broadcast."""
        matrix = self.matrix
        max_coordinates = min(matrix.n_cells, k * matrix.items.count)
        can_pack = matrix.users.largest <= ROWS_PER_TASK.of(matrix.spark)
        return can_pack and max(
            max_coordinates, n_coordinates
        ) <= BROADCAST_COORDINATES.of(matrix.spark)

    @cached_property
    def _packed(self) -> DataFrame:
        return materialize(
            repartition_for_output(self.matrix.cells, self.matrix.n_cells, "user_id")
            .groupBy("user_id")
            .agg(expr("collect_list(struct(item_id, double(n) AS n)) AS cells"))
            .selectExpr("user_id", "cells.item_id AS items", "cells.n AS counts")
        )

    @property
    def _suits_blocks(self) -> bool:
        matrix = self.matrix
        max_cells_per_id = max(matrix.users.largest, matrix.items.largest)
        return should_use_blocks(matrix.spark, matrix.n_cells, max_cells_per_id)

    def _prepared(self, k: int) -> DataFrame | None:
        """Return the materialized form of the matrix used to fit ``k`` centroids, if any."""
        if self._suits_blocks:
            return self.matrix.user_blocks
        return self._packed if self._can_broadcast(k) else None

    def _clustering(
        self, centres: DataFrame, k: int, n_coordinates: int = 0
    ) -> Clustering:
        centres = centres.select("cluster_id", "item_id", "weight")
        if k and self._suits_blocks:
            n_partitions = estimate_block_count(
                self.matrix.spark, max(self.matrix.n_cells, n_coordinates)
            )
            return _BlockClustering.around(
                self.matrix.user_blocks, centres, n_partitions
            )
        if self._can_broadcast(k, n_coordinates):
            return _BroadcastClustering(self._packed, centres.toArrow())
        return _JoinedClustering(self.matrix, materialize(centres))

    def around(self, centres: DataFrame) -> Clustering:
        """Build a clustering from materialized centroids."""
        k, n_coordinates = centres.selectExpr(
            "count(DISTINCT cluster_id)", "count(*)"
        ).first()
        return self._clustering(centres, k, n_coordinates)

    def _starting_at(self, users: pa.Table) -> Clustering:
        """Initialize centroids from the vectors of a few ``users``, with cluster ids from 0."""
        users = users.append_column(
            "cluster_id", pa.array(range(len(users)), pa.int32())
        )
        cluster_ids = broadcast(self.matrix.spark.createDataFrame(users))
        cells = self.matrix.cells.join(cluster_ids, "user_id")
        return self._clustering(
            cells.withColumn("weight", expr("double(n)")), len(users)
        )

    def _random_users(self, k: int, seed: int) -> pa.Table:
        """Sample up to ``k`` users with distinct vectors by hashing the seed and the vector.

        As in k-means++, sampling is weighted by squared norm. Otherwise outliers pull centroids
        away from the other users for many iterations.
        """
        uniform_expr = f"(pmod(xxhash64({seed}L, fingerprint), {2**53}) + 1) / {2**53}"
        return (
            self.matrix.cells.groupBy("user_id")
            .agg(
                set_fingerprint("item_id", "n").alias("fingerprint"),
                expr(_USER_NORM_EXPR),
            )
            .groupBy("fingerprint", "own_norm")
            .agg(F.min("user_id").alias("user_id"))
            .orderBy(expr(f"-ln({uniform_expr}) / own_norm"))
            .limit(k)
            .select("user_id")
            .toArrow()
        )

    def fit_each(
        self, k_values: Sequence[int], seed: int, max_passes: int, tolerance: float
    ) -> list[KMeansResult]:
        """Fit each k from random initial centroids until none shifts by more than ``tolerance``.

        A fit that does not converge within ``max_passes`` iterations logs a warning and is returned
        with ``settled=False``.
        """
        if min(k_values) < 1:
            raise ValueError(
                f"There must be at least one cluster, not {min(k_values)}."
            )
        matrix = self.matrix
        initial_users, _ = run_concurrently(
            matrix.spark,
            lambda: self._random_users(max(k_values), seed),
            lambda: self._prepared(min(k_values)),
        )

        def fit_one(k: int) -> KMeansResult:
            clustering = self._starting_at(initial_users[:k])
            n_iterations = 0
            converged = not matrix.n_cells
            while n_iterations < max_passes and not converged:
                previous = clustering
                clustering = clustering.advance()
                n_iterations = n_iterations + 1
                converged = bool(clustering.farthest_move_from(previous) <= tolerance)
                previous.release()
            if not converged:
                log.warning(
                    "K-means with k = %d has not settled after %d passes.",
                    k,
                    n_iterations,
                )
            return KMeansResult(clustering, n_iterations, converged)

        return run_concurrently(matrix.spark, *(partial(fit_one, k) for k in k_values))

    def fit(
        self,
        k: int,
        seed: int,
        max_passes: int = MAX_ITERATIONS,
        tolerance: float = TOLERANCE,
    ) -> KMeansResult:
        return self.fit_each([k], seed, max_passes, tolerance)[0]

    def fit_from_lowest_ids(self, k: int, n_iterations: int) -> Clustering:
        """Start from the ``k`` lowest user ids and return the clustering of the last iteration."""
        initial_users = (
            self.matrix.users.sizes.select("user_id").orderBy("user_id").limit(k)
        )
        clustering = self._starting_at(initial_users.toArrow())
        for _ in range(n_iterations - 1 if self.matrix.n_cells else 0):
            previous = clustering
            clustering = clustering.advance()
            previous.release()
        return clustering


def _compute_distance_terms(matrix: RatingMatrix, labels: DataFrame) -> DataFrame:
    """Compute the terms of each user's squared distance to their cluster mean.

    These are the user's squared norm (``own_norm``), their ``dot`` product with the cluster total,
    that total's squared ``norm``, and the cluster size (``members``).
    """
    totals = materialize(compute_cluster_totals(matrix, labels))
    norms = totals.groupBy("cluster_id").agg(expr("sum(total * total) AS norm"))
    cells = matrix.users.look_up(matrix.cells, labels.select("user_id", "cluster_id"))
    return (
        salted_join(cells, totals, ["item_id", "cluster_id"], matrix.items.hot)
        .groupBy("user_id", "cluster_id")
        .agg(expr(_USER_NORM_EXPR), expr("sum(n * total) AS dot"))
        .join(broadcast(norms), "cluster_id")
        .join(compute_cluster_sizes(labels), "cluster_id")
    )


def compute_centroid_distances(
    matrix: RatingMatrix, labels: DataFrame | Clustering
) -> DataFrame:
    """Return ``(user_id, cluster_id, n_peers, sq_distance)`` relative to each user's cluster mean.

    All sums are whole numbers until the final division, so a singleton cluster has a distance of
    exactly 0. Pass the matrix's clustering instead of its ``labels`` to avoid reshuffling a large
    matrix.
    """
    if isinstance(labels, _BlockClustering):
        terms = labels.against_own_clusters()
    elif isinstance(labels, DataFrame):
        terms = _compute_distance_terms(matrix, labels)
    else:
        terms = _compute_distance_terms(matrix, labels.labels)
    sq_distance = expr(
        "((own_norm * members - 2 * dot) * members + norm) / pow(members, 2)"
    )
    return terms.select(
        "user_id",
        "cluster_id",
        expr("members - 1 AS n_peers"),
        round_metric(greatest(sq_distance, lit(0.0))).alias("sq_distance"),
    )
