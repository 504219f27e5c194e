"""Jobs that cluster users by k-means or profile attribute and find peers within each cluster."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from reelkin.operators import profiles
from reelkin.operators.clustering import (
    DEFAULT_K,
    MAX_ITERATIONS,
    TOLERANCE,
    KMeansResult,
    KMeans,
    compute_centroid_distances,
)
from reelkin.operators.matrix import (
    RatingMatrix,
    aggregate_cells,
    filter_users,
    filter_valid_ratings,
)
from reelkin.operators.peers import (
    DEFAULT_SEED,
    sample_peers,
    find_all_peers,
    add_peer_counts,
)
from reelkin.plans.parallel import run_concurrently
from reelkin.plans.scratch import materialize
from reelkin.plans.skew import look_up
from reelkin.sources import lines
from reelkin.sources.dataset import Assignments, Dataset, Targets, load_assignments
from reelkin.sources.output import Output

FIXED_PASSES = 20


def fit_and_save(kmeans: KMeans, output: Output, settings: dict) -> DataFrame:
    """Fit k-means and publish ``centres``, with the ``settings`` and fit outcome as metadata."""
    result = kmeans.fit(**settings)
    output.note(**settings, **result.notes)
    return output.publish(centres=result.clustering.centres)


def assign_and_save(
    stored_ratings: DataFrame,
    incoming_ratings: DataFrame,
    output: Output,
    settings: dict,
) -> DataFrame:
    """Publish cluster ``assignments`` for existing users and for new users in the incoming batch.

    Reuses the saved ``centres`` if they were fitted with the same ``settings``.
    """
    stored_kmeans = KMeans(RatingMatrix.of(stored_ratings))

    def load_or_fit_centroids() -> DataFrame:
        if "centres" in output and settings.items() <= output.notes.items():
            return output.read("centres")
        return fit_and_save(stored_kmeans, output, settings)

    def build_new_user_kmeans() -> KMeans:
        users = stored_kmeans.matrix.users
        cells = look_up(
            aggregate_cells(incoming_ratings),
            users.sizes,
            "user_id",
            users.count,
            "left_anti",
        )
        return KMeans(RatingMatrix(materialize(cells)))

    def assign_users(source: str, kmeans: KMeans) -> DataFrame:
        labels = kmeans.around(centroids).labels
        return labels.select("user_id", lit(source).alias("source"), "cluster_id")

    spark = output.spark
    centroids, new_kmeans = run_concurrently(
        spark, load_or_fit_centroids, build_new_user_kmeans
    )
    label_dfs = run_concurrently(
        spark,
        partial(assign_users, "stored", stored_kmeans),
        partial(assign_users, "new", new_kmeans),
    )
    return output.publish(
        assignments=add_peer_counts(DataFrame.union(*label_dfs), settings["k"])
    )


def kmeans_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    max_passes: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit ``k`` centroids to the users' rating counts and return each centroid's movie weights.

    Iterates until no centroid moves by more than ``tolerance``, or ``max_passes`` is reached.
    Publishes ``centres``, the complete model, which ``KMeans.around`` can reuse. Records the
    iteration count (``passes``) and whether the fit converged (``settled``) as metadata.
    """
    kmeans = KMeans(RatingMatrix.of(Dataset(spark, data_dir).ratings()))
    settings = {"k": k, "seed": seed, "max_passes": max_passes, "tolerance": tolerance}
    return fit_and_save(kmeans, Output(spark, out_dir, start_empty=True), settings)


def kmeans_assign(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    max_passes: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Assign existing users and an incoming batch's new users to clusters, and count their peers.

    Reuses the saved ``centres`` if they were fitted with the same settings. Otherwise, fits them
    to the existing users first, as ``kmeans_fit`` does. Publishes ``assignments``.
    """
    data = Dataset(spark, data_dir)
    incoming_ratings = lines.select_accepted_ratings(data.parsed_ratings()[0])
    settings = {"k": k, "seed": seed, "max_passes": max_passes, "tolerance": tolerance}
    return assign_and_save(
        data.ratings(), incoming_ratings, Output(spark, out_dir), settings
    )


def kmeans_choose_k(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ks: Sequence[int] = (25, 50, 100, 200),
    seed: int = DEFAULT_SEED,
    max_passes: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Run k-means for several values of k to compare inertia and the number of singleton clusters.

    Publishes all ``assignments`` and a ``summary`` with one row per k. Records the outcome of each
    fit in the ``fits`` metadata.
    """
    matrix = RatingMatrix.of(Dataset(spark, data_dir).ratings())
    ks = sorted(set(ks))

    def build_assignments(k: int, result: KMeansResult) -> DataFrame:
        return compute_centroid_distances(matrix, result.clustering.labels).select(
            lit(k).alias("k"), "*"
        )

    results = dict(zip(ks, KMeans(matrix).fit_each(ks, seed, max_passes, tolerance)))
    assignment_dfs = run_concurrently(
        spark, *(partial(build_assignments, k, result) for k, result in results.items())
    )
    output = Output(spark, out_dir)
    output.note(fits=[{"k": k, **result.notes} for k, result in results.items()])
    output.stage(assignments=reduce(DataFrame.union, assignment_dfs))
    assignments = output.read("assignments")
    summary = assignments.groupBy("k").agg(
        expr("sum(sq_distance) AS total_sq_distance"),
        expr("max(n_peers) + 1 AS largest_cluster"),
        expr("count_if(n_peers = 0) AS n_without_peer"),
    )
    output.publish(summary=summary)
    return assignments


def kmeans_reproducible(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    passes: int = FIXED_PASSES,
) -> DataFrame:
    """Run k-means for a fixed number of iterations, initialised from the ``k`` lowest user ids.

    ``sq_distance`` is the squared distance to the user's centroid after the final iteration.
    """
    matrix = RatingMatrix.of(Dataset(spark, data_dir).ratings())
    clustering = KMeans(matrix).fit_from_lowest_ids(k, passes)
    return compute_centroid_distances(matrix, clustering).drop("n_peers")


def cluster_profiles(
    spark: SparkSession, data_dir: str, *, assignments: Assignments = None
) -> DataFrame:
    """Describe each cluster by gender, age band, occupation and favourite genre.

    Uses the saved ``assignments`` if given, otherwise the ``kmeans_reproducible`` clusters.
    ``lift`` measures how much more common a value is in the cluster than among all clustered users.
    """
    data = Dataset(spark, data_dir)
    matrix = RatingMatrix.of(data.ratings())
    members = load_assignments(spark, assignments)
    if members is None:
        members = KMeans(matrix).fit_from_lowest_ids(DEFAULT_K, FIXED_PASSES).labels
    members = members.join(
        profiles.decode_user_attributes(data.user_profiles()), "user_id", "left"
    )
    members = members.join(
        profiles.find_favourite_genres(matrix, data.movies()), "user_id", "left"
    )
    return profiles.describe_clusters(members, "gender", "age", "occupation", "genre")


def _get_cluster_members(
    data: Dataset, assignments: Assignments, cluster_expr: str
) -> DataFrame:
    """Return ``(user_id, cluster_id)`` from ``assignments``, or else from raters' profiles.

    The fallback uses ``cluster_expr`` as the cluster id and drops users for whom it is null.
    """
    if assignments is not None:
        return load_assignments(data.spark, assignments)
    raters = filter_valid_ratings(data.ratings()).select("user_id").distinct()
    members = (
        data.user_profiles()
        .selectExpr("user_id", f"{cluster_expr} AS cluster_id")
        .dropna()
    )
    return filter_users(members, raters)


def user_cluster(
    spark: SparkSession,
    data_dir: str,
    *,
    assignments: Assignments = None,
    targets: Targets = None,
) -> DataFrame:
    """Return each target or requesting user's cluster, from ``assignments`` or by occupation."""
    data = Dataset(spark, data_dir)
    return filter_users(
        _get_cluster_members(data, assignments, "occupation"), data.targets(targets)
    )


def peer_counts(
    spark: SparkSession, data_dir: str, *, assignments: Assignments = None
) -> DataFrame:
    """Count each user's peers, clustering by saved ``assignments`` or by occupation."""
    members = materialize(
        _get_cluster_members(Dataset(spark, data_dir), assignments, "occupation")
    )
    return add_peer_counts(members, members.select("cluster_id").distinct().count())


def random_peer(
    spark: SparkSession,
    data_dir: str,
    *,
    assignments: Assignments = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample one peer per user uniformly and reproducibly, by ``assignments`` or occupation."""
    return sample_peers(
        _get_cluster_members(Dataset(spark, data_dir), assignments, "occupation"), seed
    )


def cluster_peers(
    spark: SparkSession,
    data_dir: str,
    *,
    assignments: Assignments = None,
    targets: Targets = None,
) -> DataFrame:
    """Return all peers of each target or requesting user, by saved ``assignments`` or zip code."""
    data = Dataset(spark, data_dir)
    members = _get_cluster_members(data, assignments, "nullif(trim(zip_code), '')")
    peers = find_all_peers(members, data.targets(targets))
    return (
        peers.withColumnRenamed("cluster_id", "zip_code")
        if assignments is None
        else peers
    )
