"""Set similarity searches over users, each represented by the set of movies they rated.

Comparing all users who share a movie is quadratic as soon as one movie is popular. These searches
return exact results without doing so. With each history sorted from most to least rated, a movie's
*prefix* (column ``head``) is the history up to and including it, and ``depth`` is the prefix
length. Two users only need to be joined on the rarest movie they share, where their two prefixes
contain their entire overlap:

* The overlap is at most the prefix length. If that is too small, the user is not indexed under the
  movie at all, which prunes the popular end of most histories. This is the prefix filter of Xiao,
  Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
* Users with the same prefix have the same overlap with any user joined on that movie, so only the
  shortest few can be nearest. The j-th most rated movie has at most 2**(j - 1) distinct prefixes
  however many raters it has, and any number of identical histories have one prefix per movie.
* Bitmap filters prune most remaining pairs inside the join, before anything is shuffled.
* A large search first scores a few MinHash candidates per user. The k-th smallest distance among
  them is an upper bound (column ``bar``) used to prune all other candidates.

The overlap of the remaining pairs is also computed inside the join, and each task keeps only the
top few per user. The computation can still be quadratic, but the shuffle is not.

That join replicates a history once per movie. For a large matrix, the nearest and most similar
users are therefore found by a block product, which compares the most rated movies as bitsets.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    inline,
    lit,
    struct,
    xxhash64,
)

from reelkin.functions import sparse
from reelkin.functions.signatures import set_fingerprint
from reelkin.operators.matrix import CELL_KEY, RatingMatrix, filter_users
from reelkin.plans.blocks import compute_block_product, should_use_blocks
from reelkin.plans.parallel import run_concurrently
from reelkin.plans.ranking import rank_large_groups, top_per_group
from reelkin.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregates,
)
from reelkin.plans.skew import (
    HotKeys,
    fits_broadcast,
    look_up,
    auto_tiled_join,
    salted_join,
    tiled_join,
)
from reelkin.settings import LARGE_GROUP_THRESHOLD, ROWS_PER_TASK

# Evaluating a join condition on a pair costs a small fraction of producing a row.
_TESTS_PER_ROW = 10

# Compute distance bounds first if the estimated work exceeds this many tasks' worth of rows.
_LOADS_WORTH_A_BAR = 50

# Maximum length of a history that is embedded in a shuffled posting.
_CARRIED_MOVIES = 512

# Number of MinHash values per user, and the indices of the values in each LSH band.
_MINIMA = 16
_BANDS = [
    range(start, start + width)
    for width in (1, 2, 4)
    for start in range(0, _MINIMA, width)
]

# The approximate search runs more passes until it meets the accuracy target on a sample of users.
_SAMPLED_USERS = 400
_GOOD_SHARE = 0.95
_MAX_PASSES = 4

_PAIR = ["user_id", "size", "other_id", "other_size"]
_OVERLAP = ["size", "other_size", "n_common"]

# Given SQL for the sizes of two sets and their overlap, returns SQL for whether the second matches
# the first. It must stay true if the overlap grows, or if a set loses an unshared movie.
MatchPredicate = Callable[[str, str, str], str]

# Given the same inputs, returns SQL for the sets' distance. It must not increase in either case.
DistanceExpr = Callable[[str, str, str], str]


def _symmetric_difference_sql(
    size: str = "size", other_size: str = "other_size", common: str = "n_common"
) -> str:
    """Return SQL for the symmetric difference size: the squared distance of the 0/1 vectors."""
    return f"({size} + {other_size} - 2 * {common})"


def _jaccard_sql(
    size: str = "size", other_size: str = "other_size", common: str = "n_common"
) -> str:
    return f"({common} / ({size} + {other_size} - {common}))"


def _rename_as_other(users: DataFrame) -> DataFrame:
    """Rename the user columns for the other side of a self-join."""
    renames = {name: f"other_{name}" for name in users.columns if name != "item_id"}
    return users.withColumnsRenamed(renames | {"user_id": "other_id"})


def _count_overlap_packed(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    item_sets = matrix.histories.select("user_id", "items")
    n_cells = matrix.n_cells
    overlap_sql = "bigint(size(array_intersect(items, other_items))) AS n_common"
    pairs = look_up(
        look_up(pairs, item_sets, "user_id", n_cells),
        _rename_as_other(item_sets),
        "other_id",
        n_cells,
    )
    return pairs.selectExpr(*_PAIR, overlap_sql)


def _count_overlap_by_lookup(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Count the overlap by looking up each movie of the shorter history in the longer one."""
    probes = pairs.selectExpr(
        f"struct({', '.join(_PAIR)}) AS pair",
        "if(size <= other_size, user_id, other_id) AS user_id",
        "if(size <= other_size, other_id, user_id) AS longer_id",
    )
    return (
        matrix.with_each_cell(probes, matrix.seen)
        .selectExpr("pair", "longer_id AS user_id", "item_id")
        .join(matrix.long_cells, CELL_KEY, "left_semi")
        .select("pair.*")
        .groupBy(*_PAIR)
        .agg(expr("count(*) AS n_common"))
    )


def _add_overlap_counts(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Add ``n_common`` to distinct pairs of users who share a movie."""
    pairs = materialize(pairs)
    if matrix.long_cells is None:
        return _count_overlap_packed(matrix, pairs)
    both_packed = greatest("size", "other_size") <= matrix.users.rows_per_part
    long_overlaps = _count_overlap_by_lookup(matrix, pairs.filter(~both_packed))
    return _count_overlap_packed(matrix, pairs.filter(both_packed)).unionByName(
        long_overlaps
    )


def _generate_minhash_pairs(
    matrix: RatingMatrix, query_users: DataFrame | None, k: int, seed: int
) -> DataFrame:
    """Pair each query user with the few shortest histories in each of their MinHash buckets.

    The result may contain duplicate pairs.
    """
    minhashes = [f"min(xxhash64({seed}, {i}, item_id))" for i in range(_MINIMA)]
    band_keys = ", ".join(
        f"xxhash64({', '.join(minhashes[i] for i in band)})" for band in _BANDS
    )
    signatures = matrix.cells.groupBy("user_id").agg(
        expr("count(*) AS size"), expr(f"array({band_keys}) AS bands")
    )
    user_bands = materialize(signatures).selectExpr(
        "user_id", "size", "explode(bands) AS band"
    )
    buckets, n_buckets = materialize_with_count(
        top_per_group(user_bands, ["band"], ["size", "user_id"], k + 3)
        .groupBy("band")
        .agg(
            expr(
                "collect_list(struct(user_id AS other_id, size AS other_size)) AS others"
            )
        )
        .filter("size(others) > 1")
    )
    joined = look_up(
        filter_users(user_bands, query_users), buckets, "band", n_buckets * (k + 3)
    )
    return joined.selectExpr("user_id", "size", "inline(others)").filter(
        "user_id != other_id"
    )


def _build_long_history_postings(matrix: RatingMatrix) -> DataFrame | None:
    """Build postings for long histories, which share a prefix hash only if they are identical."""
    cells = matrix.long_cells
    if cells is None:
        return None
    signatures = cells.groupBy("user_id").agg(
        set_fingerprint("item_id").alias("head"), *matrix.bitmap.aggregates()
    )
    ranked = rank_large_groups(cells, ["user_id"], [desc("raters"), desc("item_id")])
    ranked = ranked.selectExpr(
        *CELL_KEY, "raters", "group_size AS size", "rank AS depth"
    )
    return materialize(salted_join(ranked, signatures, ["user_id"], matrix.users.hot))


class _NeighborSearch:
    """Search for the neighbors of ``targets``, or of all users, that satisfy ``predicate``.

    A *posting* indexes a user under a movie, with their ``size``, bitmap, prefix length (``depth``)
    and prefix hash (``head``).
    """

    def __init__(
        self, matrix: RatingMatrix, predicate: MatchPredicate, targets: DataFrame | None
    ):
        self.matrix, self.close_enough = matrix, predicate
        (self._targets, self._n_asking), self._long, _ = run_concurrently(
            matrix.spark,
            lambda: self._measure(targets),
            lambda: _build_long_history_postings(matrix),
            lambda: matrix.histories,
        )
        # Bitmaps make postings wide. If all users are queried, the number of query postings also
        # bounds the number of indexed postings.
        self._tiled = not fits_broadcast(
            matrix.cells, self._n_asking * matrix.bitmap.words // 2
        )
        self._longest_carried = matrix.users.rows_per_part
        if self._tiled or not fits_broadcast(matrix.cells, matrix.n_cells):
            self._longest_carried = min(self._longest_carried, _CARRIED_MOVIES)

    def _measure(self, targets: DataFrame | None) -> tuple[DataFrame | None, int]:
        """Return the targets that have at least one rating, and their total posting count."""
        if targets is None:
            return None, self.matrix.n_cells
        sizes = filter_users(self.matrix.users.sizes, targets)
        sizes, totals = materialize_with_aggregates(
            sizes, cells=expr("nvl(sum(size), 0)")
        )
        return sizes, totals["cells"]

    @property
    def askers(self) -> DataFrame:
        """The query users, as ``(user_id, size)``."""
        return self.matrix.users.sizes if self._targets is None else self._targets

    def postings(self, users: DataFrame | None = None) -> DataFrame:
        """Build postings for all users, or for ``users`` with their ``bar`` column if present.

        ``items`` is null for histories that are too long to embed.
        """
        bitmap = self.matrix.bitmap
        histories = self.matrix.histories
        long_postings = self._long
        extra_columns = ["bar"] if users is not None and "bar" in users.columns else []
        if users is not None:
            users = users.select("user_id", *extra_columns)
            histories = histories.join(users, "user_id")
            long_postings = long_postings and self.matrix.users.look_up(
                long_postings, users
            )
        postings = histories.selectExpr(
            "*", "posexplode(items) AS (place, item_id)"
        ).selectExpr(
            *CELL_KEY,
            *extra_columns,
            "size",
            f"if(size <= {self._longest_carried}, items, NULL) AS items",
            "raters[place] AS raters",
            "place + 1L AS depth",
            "xxhash64(slice(items, 1, place + 1)) AS head",
            *bitmap.columns,
        )
        if long_postings is not None:
            postings = postings.unionByName(long_postings, allowMissingColumns=True)
        return postings.selectExpr("*", bitmap.hidden())

    def _met(
        self,
        queries: DataFrame,
        indexed: DataFrame,
        hot_items: HotKeys | None,
        predicate: MatchPredicate,
    ) -> DataFrame:
        """Join query and indexed postings, keeping pairs that pass the overlap upper bounds."""
        matrix = self.matrix
        item_sets = self.matrix.histories.select("user_id", "items")

        def prune_pairs(joined: DataFrame) -> DataFrame:
            for max_overlap in (
                "least(depth, other_depth)",
                matrix.bitmap.most_in_common(),
            ):
                joined = joined.filter(predicate("size", "other_size", max_overlap))
            return joined.filter("user_id != other_id")

        if self._tiled:
            n_rows = (
                matrix.n_cells
                + self._n_asking * matrix.items.mean_size / _TESTS_PER_ROW
            )
            indexed = _rename_as_other(indexed)
            return prune_pairs(
                tiled_join(
                    queries, indexed, "item_id", n_rows, matrix.items.hot, hot_items
                )
            )
        if self._targets is None:
            joined = queries.join(
                broadcast(_rename_as_other(indexed.drop("items"))), "item_id"
            )
            return prune_pairs(joined).join(
                broadcast(_rename_as_other(item_sets)), "other_id", "left"
            )
        joined = _rename_as_other(indexed).join(
            broadcast(queries.drop("items")), "item_id"
        )
        return prune_pairs(joined).join(
            broadcast(filter_users(item_sets, self._targets)), "user_id", "left"
        )

    def meet(
        self,
        indexed: DataFrame,
        hot_items: HotKeys | None,
        top_k: tuple[DistanceExpr, int] | None = None,
    ) -> DataFrame:
        """Pair query users with the matching users in ``indexed`` and compute ``n_common``.

        ``hot_items`` are the movies with very many indexed postings. If ``top_k`` is given as
        ``(distance, k)``, users who cannot be among a query user's ``k`` nearest may be omitted.
        """
        query_users, predicate = (
            self._with_bars(*top_k) if top_k else (self._targets, self.close_enough)
        )
        queries = self.postings(query_users).filter(predicate("size", "depth", "depth"))
        sides = (side.drop("head", "raters") for side in (queries, indexed))
        joined = self._met(*sides, hot_items, predicate)

        # Count each pair only at its rarest shared movie. Checking the next few movies cheaply
        # rules out most of the pair's other rows.
        lookahead_checks = (
            f"array_contains(other_items, get(items, int(depth) + {i}))"
            for i in range(4)
        )
        is_rarest_shared = "element_at(common, -1) = item_id"
        pairs = (
            joined.filter(f"({' OR '.join(lookahead_checks)}) IS NOT TRUE")
            .withColumn(
                "common", expr("explode(array(array_intersect(items, other_items)))")
            )
            .withColumn("n_common", expr("bigint(array_size(common))"))
            .filter(f"common IS NULL OR {is_rarest_shared} AND {predicate(*_OVERLAP)}")
            .selectExpr(
                *_PAIR, "n_common", "if(common IS NULL, other_id, NULL) AS uncounted"
            )
        )
        if top_k:
            order = [expr(top_k[0](*_OVERLAP)), "other_id"]
            pairs = top_per_group(pairs, ["user_id", "uncounted"], order, top_k[1])
        pairs = pairs.select(*_PAIR, "n_common")
        if self.matrix.users.largest <= self._longest_carried:
            return pairs
        pairs = materialize(pairs)
        uncounted = pairs.filter("n_common IS NULL").select(*_PAIR).distinct()
        counted = _add_overlap_counts(self.matrix, uncounted).filter(
            self.close_enough(*_OVERLAP)
        )
        return pairs.dropna().union(counted)

    def _with_bars(
        self, gap: DistanceExpr, k: int
    ) -> tuple[DataFrame | None, MatchPredicate]:
        """Return the query users and their match predicate.

        In a large search, each user gets a distance upper bound ``bar`` that the predicate applies.
        """
        items = self.matrix.items
        n_comparisons = 2 * items.short_pairs + items.hot_cells**2 / max(items.n_hot, 1)
        n_rows = n_comparisons / _TESTS_PER_ROW * self._n_asking / max(items.n_cells, 1)
        if n_rows <= max(
            _LOADS_WORTH_A_BAR * ROWS_PER_TASK.of(self.matrix.spark), items.n_cells
        ):
            return self._targets, self.close_enough

        def matches_within_bound(*overlap: str) -> str:
            return f"({self.close_enough(*overlap)}) AND {gap(*overlap)} <= bar"

        candidates = _generate_minhash_pairs(self.matrix, self._targets, k, seed=0)
        overlaps = _add_overlap_counts(self.matrix, candidates.distinct())
        distances = overlaps.selectExpr("user_id", f"double({gap(*_OVERLAP)}) AS bar")
        bounds = top_per_group(distances, ["user_id"], ["bar"], k).filter(f"rank = {k}")
        query_users = self.askers.join(bounds, "user_id", "left").fillna(
            math.inf, "bar"
        )
        return materialize(query_users), matches_within_bound

    def contenders(self, gap: DistanceExpr, k: int) -> DataFrame:
        """Return candidate pairs with ``n_common``, including each query user's top ``k`` matches.

        For popular movies, only the ``k`` shortest histories per prefix are indexed, plus one in
        case the query user is among them.
        """
        indexed = self.postings().filter(self.close_enough("depth", "size", "depth"))
        is_popular = col("raters") > LARGE_GROUP_THRESHOLD.of(self.matrix.spark)
        by_size = ["size", "user_id"]
        shortest = top_per_group(
            indexed.filter(is_popular), ["head", "item_id"], by_size, k + 1
        )
        shortest, hot_items = shortest.drop("rank"), None
        if self.matrix.items.n_hot:
            hot_items = HotKeys.of(shortest, "item_id")
        return self.meet(
            indexed.filter(~is_popular).unionByName(shortest), hot_items, (gap, k)
        )


def _suits_blocks(matrix: RatingMatrix) -> bool:
    return should_use_blocks(matrix.spark, matrix.n_cells, matrix.users.largest)


def _find_candidate_pairs_in_blocks(
    matrix: RatingMatrix, gap: Callable, k: int, targets: DataFrame | None
) -> DataFrame:
    """Return distinct pairs with ``n_common``, including each target's ``k`` nearest by ``gap``."""
    n_query_cells = matrix.n_cells
    if targets is not None:
        n_query_cells = (
            filter_users(matrix.users.sizes, targets).agg(F.sum("size")).first()[0] or 0
        )
    return compute_block_product(
        matrix.seen_by(targets).selectExpr(*CELL_KEY, "1"),
        None if targets is None else matrix.seen.selectExpr("item_id", "user_id", "1"),
        (n_query_cells, matrix.n_cells),
        partial(sparse.nearest_sets, gap=gap, k=k),
        ", ".join(f"{name} BIGINT" for name in (*_PAIR, "n_common")),
        keep=(None, partial(sparse.few_of_equal_columns, k=k + 1)),
    )


def _cross_join_users(query_users: DataFrame, other_users: list[Row]) -> DataFrame:
    """Cross join the query users with a few ``(user_id, size)`` rows, excluding self-pairs."""
    ids, sizes = (
        lit([row[i] for row in other_users]).cast("array<long>") for i in (0, 1)
    )
    other_columns = inline(arrays_zip(ids, sizes)).alias("other_id", "other_size")
    return query_users.select("*", other_columns).filter("user_id != other_id")


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        pairs, ["user_id"], [expr(_symmetric_difference_sql()), "other_id"], k
    )


def _format_neighbors(ranked: DataFrame) -> DataFrame:
    return ranked.selectExpr(
        "user_id",
        "size AS n_movies",
        "rank",
        "other_id AS neighbor_id",
        f"sqrt({_symmetric_difference_sql()}) AS distance",
        "n_common",
    )


def _find_candidate_pairs_by_join(
    matrix: RatingMatrix, k: int, targets: DataFrame | None
) -> DataFrame:
    """Return distinct pairs with ``n_common``, including each target's ``k`` nearest.

    A short history is close to every user even with no overlap, so the ``k + 1`` shortest are
    fallback candidates for all targets, and the search only considers users who could outrank them.
    """
    shortest = matrix.users.sizes.orderBy("size", "user_id").take(k + 1)
    fallback_size = shortest[-1].size if shortest else 0

    def within_fallback_distance(size: str, other_size: str, common: str) -> str:
        return f"{_symmetric_difference_sql(size, other_size, common)} <= {size} + {fallback_size}"

    search = _NeighborSearch(matrix, within_fallback_distance, targets)
    fallbacks = _cross_join_users(search.askers, shortest).selectExpr(
        "*", "0L AS n_common"
    )

    # A fallback that shares a movie appears twice. Deduplicate to the larger, correct overlap.
    pairs = _nearest(
        search.contenders(_symmetric_difference_sql, k).unionByName(fallbacks), 2 * k
    )
    return pairs.groupBy(*_PAIR).agg(expr("max(n_common) AS n_common"))


def nearest_users(
    matrix: RatingMatrix,
    k: int = 1,
    targets: DataFrame | None = None,
    include_self: bool = False,
) -> DataFrame:
    """Find each target's ``k`` nearest users by Euclidean distance between seen/unseen vectors.

    Returns ``(user_id, n_movies, rank, neighbor_id, distance, n_common)``; ties are broken by
    lowest id. With ``include_self``, the target itself is included at rank 0.
    """
    if _suits_blocks(matrix):
        pairs = _find_candidate_pairs_in_blocks(matrix, sparse.unshared, k, targets)
    else:
        pairs = _find_candidate_pairs_by_join(matrix, k, targets)
    nearest = _format_neighbors(_nearest(pairs, k))
    query_users = filter_users(matrix.users.sizes, targets)
    self_pairs = query_users.selectExpr("user_id", "size", "0", "user_id", "0D", "size")
    return self_pairs.toDF(*nearest.columns).union(nearest) if include_self else nearest


def approximate_nearest_users(matrix: RatingMatrix, slack: float) -> DataFrame:
    """Approximate ``nearest_users`` to within ``slack`` times the exact distance for most users.

    Each pass compares every user with a bounded number of MinHash candidates and with the shortest
    histories. Passes continue until 95% of a sample with known exact results is within the slack.
    If that is not reached in a few passes, this falls back to the exact search.
    """
    users = matrix.users.sizes
    sample = users.orderBy(xxhash64("user_id")).limit(_SAMPLED_USERS)
    exact, n_exact = materialize_with_count(nearest_users(matrix, 1, sample))
    if matrix.users.count <= _SAMPLED_USERS:
        return exact
    limits = broadcast(
        exact.select("user_id", (col("distance") * slack).alias("limit"))
    )
    fallbacks = _cross_join_users(users, users.orderBy("size", "user_id").take(2))

    best_pairs = fallbacks.selectExpr("*", "0L AS n_common")
    for seed in range(_MAX_PASSES):
        pairs = (
            _generate_minhash_pairs(matrix, None, 1, seed).union(fallbacks).distinct()
        )
        best_pairs = materialize(
            _nearest(
                best_pairs.drop("rank").union(_add_overlap_counts(matrix, pairs)), 1
            )
        )
        neighbors = _format_neighbors(best_pairs)
        if (
            neighbors.join(limits, "user_id").filter("distance <= limit").count()
            >= _GOOD_SHARE * n_exact
        ):
            return neighbors.join(limits, "user_id", "left_anti").union(exact)
    return nearest_users(matrix)


def most_similar_users(
    matrix: RatingMatrix, k: int, targets: DataFrame | None = None
) -> DataFrame:
    """Return ``(user_id, neighbor_id, similarity)`` for the top ``k`` positive Jaccard values."""
    if _suits_blocks(matrix):
        pairs = _find_candidate_pairs_in_blocks(
            matrix, sparse.minus_jaccard, k, targets
        )
        pairs = pairs.filter("n_common > 0")
    else:
        search = _NeighborSearch(matrix, lambda *_: "true", targets)
        pairs = search.contenders(lambda *overlap: f"-{_jaccard_sql(*overlap)}", k)
    pairs = pairs.selectExpr(
        "user_id", "other_id AS neighbor_id", f"{_jaccard_sql()} AS similarity"
    )
    return top_per_group(
        pairs, ["user_id"], [desc("similarity"), "neighbor_id"], k
    ).drop("rank")


def _find_duplicate_histories(matrix: RatingMatrix) -> DataFrame:
    """Return ``(user_id, leader_id, size)`` for users in large groups of identical histories.

    ``leader_id`` is the group's representative: its lowest user id, which gets no row of its own.
    """
    history = struct(set_fingerprint("item_id"), count("*").alias("size")).alias(
        "history"
    )
    users = matrix.cells.groupBy("user_id").agg(history)
    large_groups = (
        users.groupBy("history")
        .agg(F.min("user_id").alias("leader_id"), count("*").alias("members"))
        .filter(col("members") > LARGE_GROUP_THRESHOLD.of(matrix.spark))
    )
    members = look_up(
        users,
        large_groups,
        "history",
        matrix.users.count // LARGE_GROUP_THRESHOLD.of(matrix.spark),
    )
    return members.filter("user_id != leader_id").select(
        "user_id", "leader_id", "history.size"
    )


def _expand_duplicate_pairs(
    matrix: RatingMatrix, pairs: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Copy each representative's ``pairs`` to its duplicates, and add all within-group pairs."""
    members = matrix.users.sizes.join(duplicates.drop("size"), "user_id", "left")
    members = members.selectExpr(
        "user_id AS member_id", "nvl(leader_id, user_id) AS id"
    )
    groups = duplicates.select("leader_id", "size").distinct()
    pairs = pairs.union(
        groups.selectExpr("leader_id", "size", "leader_id", "size", "size")
    )
    pairs = pairs.withColumn("within", expr("user_id = other_id"))
    for id_column in ("user_id", "other_id"):
        pairs = auto_tiled_join(
            materialize(pairs.withColumnRenamed(id_column, "id")), members, "id"
        )
        pairs = pairs.drop("id").withColumnRenamed("member_id", id_column)
    return pairs.filter("NOT within OR other_id < user_id")


def find_similar_user_pairs(matrix: RatingMatrix, threshold: float) -> DataFrame:
    """Return ``(user_a, user_b, n_common, jaccard)`` for all pairs at or above ``threshold``.

    ``threshold`` must be positive. The longer history is the query side, so the shorter one can be
    indexed under fewer movies. Large groups of identical histories are deduplicated to one
    representative for the search, then expanded in the result.
    """
    (duplicates, n_duplicates), _ = run_concurrently(
        matrix.spark,
        lambda: materialize_with_count(_find_duplicate_histories(matrix)),
        lambda: matrix.histories,
    )
    representatives = (
        matrix.users.sizes.join(duplicates, "user_id", "left_anti")
        if n_duplicates
        else None
    )
    search = _NeighborSearch(
        matrix,
        lambda *sizes: f"{_jaccard_sql(*sizes)} >= {threshold}D",
        representatives,
    )
    indexed = search.postings(representatives).filter(
        search.close_enough("size", "size", "depth")
    )
    pairs = search.meet(
        indexed, HotKeys.of(indexed, "item_id", at_most=matrix.items.largest)
    )
    pairs = pairs.filter(
        "other_size < size OR (other_size = size AND other_id < user_id)"
    )
    if n_duplicates:
        pairs = _expand_duplicate_pairs(matrix, pairs, duplicates)
    return pairs.selectExpr(
        "least(user_id, other_id) AS user_a",
        "greatest(user_id, other_id) AS user_b",
        "n_common",
        f"{_jaccard_sql()} AS jaccard",
    )
