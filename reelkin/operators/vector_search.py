"""Maximum inner product search over learned movie vectors.

Movies are bucketed into shells by their distance from the mean vector. A movie's score exceeds the
mean vector's by at most that distance times the query's norm (Teflioudi, Gemulla and Mykytiuk,
"LEMP: Fast Retrieval of Large Entries in a Matrix Product", 2015). The outermost shell has a
bounded size and is broadcast. Each query is then routed only to the inner shells that could still
improve its top results.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    reduce,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from reelkin.functions.kernels import SCORE_TOLERANCE, DenseVectors
from reelkin.plans.parallel import share, repartition_for_output
from reelkin.plans.ranking import top_per_group, add_row_index
from reelkin.plans.scratch import materialize, materialize_with_count
from reelkin.plans.skew import HotKeys
from reelkin.settings import BROADCAST_COORDINATES

_MATCHES = "query_id BIGINT, item_id BIGINT, score DOUBLE"

# A matrix product computes about this many scores in the time Spark takes to process one row.
_SCORES_PER_ROW = 1_000

# Assign each movie to this many clusters, so that one near a boundary is found from either side.
_HOMES = 2


def dot(one: Column | str, other: Column | str) -> Column:
    products = zip_with(one, other, lambda x, y: x.cast("double") * y)
    return reduce(products, lit(0.0), lambda acc, product: acc + product)


def length(vector: Column | str) -> Column:
    return sqrt(dot(vector, vector))


def _search_broadcast(queries: DataFrame, movies: DataFrame) -> DataFrame:
    get_vectors = share(queries.sparkSession, DenseVectors(movies.toArrow()))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from get_vectors().search(pa.table(batch))

    return queries.withColumn("bar", lit(float("-inf"))).mapInArrow(
        search_batches, _MATCHES
    )


def _search_shells(visits: DataFrame, movies: DataFrame, shell_size: int) -> DataFrame:
    """Search each shell with the queries routed to it, salting hot shells to bound task size."""
    visits, n_visits = materialize_with_count(visits)
    keys = ["shell"]
    if hot_shells := HotKeys.of(visits, "shell", at_most=n_visits):
        visits, movies, keys = (
            hot_shells.divide(visits),
            hot_shells.copy(movies),
            ["shell", "salt"],
        )

    def search_shell(queries: pa.Table, shell: pa.Table) -> pa.Table:
        if not (len(queries) and len(shell)):
            return pa.table({})
        return pa.Table.from_batches(DenseVectors(shell).search(queries))

    equivalent_rows = n_visits * shell_size / _SCORES_PER_ROW
    visits, movies = (
        repartition_for_output(df, equivalent_rows, *keys).groupBy(*keys)
        for df in (visits, movies)
    )
    return visits.cogroup(movies).applyInArrow(search_shell, _MATCHES)


def find_top_dot_products(
    queries: DataFrame, n_queries: int, movies: DataFrame, dimensions: int
) -> DataFrame:
    """Return ``(query_id, item_id, score)`` rows that include each query's top ``wanted`` movies.

    ``queries`` has ``(query_id, vector, wanted)``. ``movies`` has ``(item_id, vector)`` and should
    be materialized. Queries may list ``skipped`` movies to exclude. The search is exact, with ties
    broken by lowest movie id. The result may contain extra rows, so callers must rank it.
    """
    shell_size = max(1, BROADCAST_COORDINATES.of(movies.sparkSession) // dimensions)
    mean_aggs = (avg(col("vector")[dimension]) for dimension in range(dimensions))
    n_movies, *mean_vector = movies.agg(count("*"), *mean_aggs).first()
    if not n_movies:
        return movies.sparkSession.createDataFrame([], _MATCHES)
    queries = repartition_for_output(
        queries, n_queries * min(n_movies, shell_size) / _SCORES_PER_ROW, "query_id"
    )
    if n_movies <= shell_size:
        return _search_broadcast(queries, movies)

    radius = length(zip_with("vector", lit(mean_vector), lambda x, y: x - y))
    indexed_movies, _ = add_row_index(
        movies.withColumn("radius", radius), [desc("radius"), "item_id"]
    )
    movies = materialize(
        indexed_movies.withColumn("shell", expr(f"position div {shell_size}"))
    )
    outer_matches = materialize(_search_broadcast(queries, movies.filter("shell = 0")))
    inner_movies = movies.filter("shell > 0")

    radii = inner_movies.groupBy("shell").agg(F.max("radius").alias("radius"))
    radii = radii.agg(collect_list(struct("shell", "radius"))).scalar()
    match_stats = outer_matches.groupBy("query_id").agg(
        count("*").alias("found"), F.min("score").alias("last")
    )
    shell_filter = (
        f"shell -> at_mean + length * shell.radius >= bar - {SCORE_TOLERANCE}"
    )
    visits = (
        queries.join(match_stats, "query_id")
        .select(
            *queries.columns,
            expr("if(found < wanted, double('-inf'), last) AS bar"),
            dot("vector", lit(mean_vector)).alias("at_mean"),
            length("vector").alias("length"),
            radii.alias("shells"),
        )
        .selectExpr(
            *queries.columns,
            "bar",
            f"explode(filter(shells, {shell_filter}).shell) AS shell",
        )
    )
    return outer_matches.unionByName(_search_shells(visits, inner_movies, shell_size))


def approximate_top_dot_products(
    movies: DataFrame, wanted: int, probes: int, dimensions: int
) -> DataFrame:
    """Approximate ``find_top_dot_products`` for materialized unit vectors against themselves.

    Builds an inverted file (IVF) index: sampled movies serve as pivots, and every movie is assigned
    to the clusters of its two nearest pivots. A query searches only its ``probes`` nearest clusters,
    so its cost grows with the square root of the catalogue size. Its own two clusters are searched
    first, which sets a minimum score for matches from the rest.
    """
    n_movies = movies.count()
    probes = max(probes, wanted)
    n_pivots = max(1, _HOMES * math.isqrt(n_movies * probes))
    distinct_vectors = movies.groupBy("vector").agg(F.min("item_id").alias("item_id"))
    pivots = materialize(distinct_vectors.orderBy(xxhash64("item_id")).limit(n_pivots))
    queries = movies.selectExpr("item_id AS query_id", "vector", f"{probes}L AS wanted")
    nearest_pivots = find_top_dot_products(queries, n_movies, pivots, dimensions)
    nearest_pivots = materialize(
        top_per_group(nearest_pivots, ["query_id"], [desc("score"), "item_id"], probes)
    )

    assignments = nearest_pivots.filter(f"rank <= {_HOMES}").selectExpr(
        "query_id AS item_id", "item_id AS shell"
    )
    clustered_movies = movies.join(assignments, "item_id")
    hot_clusters = HotKeys.of(assignments, "shell", at_most=n_movies)

    def refine_matches(top_matches: DataFrame, clusters: DataFrame) -> DataFrame:
        """Search each query's ``clusters``, merge the results with ``top_matches`` and re-rank."""
        thresholds = top_matches.filter(f"rank = {wanted}").selectExpr(
            "query_id", "score AS bar"
        )
        visits = (
            queries.withColumn("wanted", expr(f"{wanted}L"))
            .join(thresholds, "query_id", "left")
            .fillna(-math.inf, "bar")
            .join(clusters.selectExpr("query_id", "item_id AS shell"), "query_id")
        )
        search_inputs = visits, clustered_movies
        if hot_clusters:
            search_inputs = (
                df.withColumn("shell", xxhash64("shell", "salt")).drop("salt")
                for df in (
                    hot_clusters.copy(visits),
                    hot_clusters.divide(clustered_movies),
                )
            )
        matches = _search_shells(*search_inputs, _HOMES * n_movies // n_pivots)
        matches = matches.union(top_matches.select(matches.columns))
        matches = repartition_for_output(
            matches, (_HOMES + 1) * wanted * n_movies, "query_id"
        )
        matches = matches.groupBy("query_id", "item_id").agg(
            F.max("score").alias("score")
        )
        return top_per_group(matches, ["query_id"], [desc("score"), "item_id"], wanted)

    initial_matches = refine_matches(
        nearest_pivots.filter(f"rank <= {wanted}"),
        nearest_pivots.filter(f"rank <= {_HOMES}"),
    )
    return refine_matches(
        materialize(initial_matches), nearest_pivots.filter(f"rank > {_HOMES}")
    ).drop("rank")
