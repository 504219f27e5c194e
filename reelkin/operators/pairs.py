"""Aggregates over the common raters of two movies.

Each pair is keyed by its rarer movie: every rater of that movie contributes the more popular prefix
of their history. A very popular movie is thus never expanded against its many partners, and all
rows of a pair are produced in one task, where they are aggregated without a shuffle. Movies are
grouped into *shards* (column ``lane``), and a task receives a history once per shard.

Long histories are never exploded into pairs this way. They are looked up for specific pairs only.

Results are keyed by ``item_a <= item_b``. Aggregates refer to a user's ratings as ``x`` and ``y``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, expr, greatest, least, lit, xxhash64

from reelkin.operators.matrix import CELL_KEY, RatingMatrix
from reelkin.plans.blocks import should_use_blocks
from reelkin.plans.parallel import repartition_for_output, estimate_task_count
from reelkin.plans.ranking import top_per_group
from reelkin.plans.scratch import materialize, materialize_with_aggregates
from reelkin.plans.skew import (
    HotKeys,
    broadcast_if_fits,
    fits_broadcast,
    hash_join,
    look_up,
    many_to_many_join,
    auto_tiled_join,
)

PAIR_KEY = ["item_a", "item_b"]
_CO_RATING_COLUMNS = ["item_id", "partner_id", "x", "y"]
_PARTNER_CELL_KEY = ["user_id", "partner_id"]

# Looking up one movie in a packed history costs a fraction of aggregating a row.
_LOOKUPS_PER_ROW = 4

# With fewer lookups per cell than this, packing the histories is not worth the cost.
_PACKING_LOOKUP_THRESHOLD = 2

# Maximum number of copies of a history that one task produces.
_COPIES_PER_TASK = 512

# Shards are hash-partitioned across tasks, so several per task are needed to balance the load.
_SHARDS_PER_TASK = 8

# A block product computes about this many terms in the time Spark takes to process one row.
_TERMS_PER_ROW = 10


def pairs_suit_blocks(matrix: RatingMatrix) -> bool:
    """Return whether to compare movies by block product, which also expands long histories."""
    users = matrix.users
    within_budget = (
        users.hot_cells * users.largest / 2 <= _TERMS_PER_ROW * users.short_pairs
    )
    return within_budget and should_use_blocks(
        matrix.spark, matrix.n_cells, matrix.items.largest
    )


def pair_key(left: str, right: str) -> list[Column]:
    """Return the canonical ``(item_a, item_b)`` key for two movie id columns."""
    return [least(left, right).alias("item_a"), greatest(left, right).alias("item_b")]


def add_pair_hash(df: DataFrame) -> DataFrame:
    """Add ``pair``, a single-column hash of the pair key for use in hot key lists."""
    return df.withColumn("pair", xxhash64(*PAIR_KEY))


def join_item_values(
    matrix: RatingMatrix, pairs: DataFrame, item_values: DataFrame
) -> DataFrame:
    """Join narrow ``item_values`` for both movies, suffixing the columns with ``_a`` and ``_b``."""
    for side in "ab":
        renames = {name: f"{name}_{side}" for name in item_values.columns} | {
            "item_id": f"item_{side}"
        }
        if not fits_broadcast(item_values, matrix.items.count):
            pairs = materialize(pairs)
        pairs = look_up(
            pairs,
            item_values.withColumnsRenamed(renames),
            f"item_{side}",
            matrix.items.count,
        )
    return pairs


def _replicate_short_histories(matrix: RatingMatrix) -> DataFrame:
    """Replicate each short history ``n_shares`` times to spread its fan-out across tasks."""
    histories = matrix.histories.select("user_id", "size", "items", "ratings", "raters")
    unreplicated = histories.withColumns({"n_shares": lit(1), "share": lit(0)})
    if matrix.users.largest <= _COPIES_PER_TASK:
        return unreplicated
    replicated = (
        histories.filter(f"size > {_COPIES_PER_TASK}")
        .withColumn("n_shares", expr(f"int(ceil(size / {_COPIES_PER_TASK}))"))
        .withColumn("share", expr("explode(sequence(0, n_shares - 1))"))
    )
    replicated = repartition_for_output(
        replicated, matrix.users.short_pairs, "user_id", "share"
    )
    return unreplicated.filter(f"size <= {_COPIES_PER_TASK}").union(replicated)


def _build_history_prefixes(matrix: RatingMatrix) -> DataFrame:
    """Return each cell of a short history with its rating ``x`` and the prefix ending at it."""
    cells = _replicate_short_histories(matrix).selectExpr(
        "*", "posexplode(items) AS (place, item_id)"
    )
    return cells.filter("place % n_shares = share").selectExpr(
        *CELL_KEY,
        "ratings[place] AS x",
        "slice(items, 1, place + 1) AS items",
        "slice(ratings, 1, place + 1) AS ratings",
    )


def _shard_id_sql(matrix: RatingMatrix, item: str, salt: str = "0L") -> str:
    """Return SQL for a movie's shard id. ``salt`` splits its raters across shards."""
    n_shards = _SHARDS_PER_TASK * estimate_task_count(
        matrix.spark, matrix.users.short_pairs
    )
    return f"pmod(hash({item}, {salt}), {n_shards})"


def _partition_histories_by_shard(matrix: RatingMatrix, hot: bool) -> DataFrame:
    """Emit each history once per shard of its hot or non-hot movies, cut to the prefix needed."""
    hot_threshold = matrix.items.rows_per_part
    shard_sql = _shard_id_sql(
        matrix,
        "item",
        f"pmod(hash(user_id), ceil(raters[i] / {hot_threshold}))" if hot else "0L",
    )
    shards_sql = f"transform(items, (item, i) -> if((raters[i] > {hot_threshold}) = {hot}, {shard_sql}, -1))"
    array_columns = ("lanes", "items", "ratings")
    return (
        _replicate_short_histories(matrix)
        .withColumn("lanes", expr(shards_sql))
        .withColumn("lane", expr("explode(array_distinct(lanes))"))
        .filter("lane >= 0 AND lane % n_shares = share")
        .withColumn(
            "depth", expr("int(size + 1 - array_position(reverse(lanes), lane))")
        )
        .selectExpr(
            "lane", *(f"slice({name}, 1, depth) AS {name}" for name in array_columns)
        )
    )


def _explode_history_pairs(histories: DataFrame, include_self: bool) -> DataFrame:
    """Pair each movie in the shard with the movies that precede it in the history."""
    partners_sql = (
        f"posexplode(slice(items, 1, at + {int(include_self)})) AS (place, partner_id)"
    )
    return (
        histories.selectExpr("*", "posexplode_outer(lanes) AS (at, its_lane)")
        .filter("its_lane = lane")
        .selectExpr(
            "lane", "items[at] AS item_id", "ratings[at] AS x", "ratings", partners_sql
        )
        .selectExpr("lane", "item_id", "partner_id", "x", "ratings[place] AS y")
    )


def _aggregate_pairs(co_ratings: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Aggregate by pair. Any ``lane`` column co-locates a pair's rows, which avoids a shuffle."""
    keys = [
        name for name in ("lane", "item_id", "partner_id") if name in co_ratings.columns
    ]
    aggregated = co_ratings.groupBy(*keys).agg(*aggregates)
    return aggregated.select(
        *pair_key("item_id", "partner_id"), *aggregated.columns[len(keys) :]
    )


def _key_by_rarer_item(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Return distinct pairs as the rarer ``item_id``, its ``raters`` count and ``partner_id``."""
    pairs = pairs.select(*pair_key(*PAIR_KEY)).distinct()
    return join_item_values(matrix, pairs, matrix.items.sizes).selectExpr(
        "if(size_a <= size_b, item_a, item_b) AS item_id",
        "least(size_a, size_b) AS raters",
        "if(size_a <= size_b, item_b, item_a) AS partner_id",
    )


def _select_item_ratings(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(*CELL_KEY, "rating AS x")


def _select_partner_ratings(cells: DataFrame) -> DataFrame:
    return cells.selectExpr("user_id", "item_id AS partner_id", "rating AS y")


def _look_up_long_history_co_ratings(
    matrix: RatingMatrix, pairs: DataFrame, n_pairs: float
) -> DataFrame:
    """Look up the common raters of about ``n_pairs`` pairs among the long histories."""
    cells = matrix.long_cells
    n_cells = matrix.users.hot_cells
    hot_items = HotKeys.of(pairs, "item_id", at_most=matrix.items.count)
    item_ratings = many_to_many_join(
        pairs, _select_item_ratings(cells), "item_id", n_pairs, hot_items, n_cells
    )
    partner_ratings = broadcast_if_fits(_select_partner_ratings(cells), n_cells)
    return item_ratings.join(partner_ratings, _PARTNER_CELL_KEY).select(
        *pairs.columns, "x", "y"
    )


def _look_up_co_ratings(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Find the common raters of each pair by scanning the raters of its rarer movie."""
    pairs, totals = materialize_with_aggregates(
        _key_by_rarer_item(matrix, pairs),
        pairs=count("*"),
        lookups=expr("nvl(sum(raters), 0)"),
    )
    pairs, n_rows = (
        pairs.drop("raters"),
        matrix.n_cells + totals["lookups"] / _LOOKUPS_PER_ROW,
    )

    def join_pairs(ratings: DataFrame) -> DataFrame:
        return many_to_many_join(
            ratings, pairs, "item_id", n_rows, matrix.items.hot, totals["pairs"]
        )

    if totals["lookups"] <= matrix.n_cells * _PACKING_LOOKUP_THRESHOLD:
        item_ratings = join_pairs(_select_item_ratings(matrix.cells))
        partner_ratings = _select_partner_ratings(matrix.cells)
        return hash_join(
            item_ratings, partner_ratings, _PARTNER_CELL_KEY, matrix.n_cells
        )
    short_co_ratings = (
        join_pairs(_build_history_prefixes(matrix))
        .filter("array_contains(items, partner_id)")
        .withColumn("y", expr("ratings[array_position(items, partner_id) - 1]"))
        .select(*_CO_RATING_COLUMNS)
    )
    if matrix.long_cells is None:
        return short_co_ratings
    return short_co_ratings.union(
        _look_up_long_history_co_ratings(matrix, pairs, totals["pairs"])
    )


def _enumerate_and_aggregate_pairs(
    matrix: RatingMatrix,
    aggregates: Sequence[Column],
    named_pairs: DataFrame | None,
    only_named: bool,
) -> DataFrame:
    """Aggregate every pair of movies that occurs in a short history.

    Co-ratings from long histories are added for ``named_pairs`` and, unless ``only_named``, for all
    other pairs too. With ``only_named``, self-pairs are included, since ``named_pairs`` may contain
    them.
    """
    n_rows = matrix.users.short_pairs
    hot_threshold = matrix.items.rows_per_part

    def aggregate_shards(hot: bool) -> DataFrame:
        co_ratings = _explode_history_pairs(
            repartition_for_output(
                _partition_histories_by_shard(matrix, hot), n_rows, "lane"
            ),
            only_named,
        )
        co_ratings = co_ratings.drop("lane") if hot else co_ratings
        if matrix.long_cells is not None:
            pairs = (
                _key_by_rarer_item(matrix, named_pairs)
                .filter(f"(raters > {hot_threshold}) = {hot}")
                .drop("raters")
            )
            if not hot:
                pairs = pairs.withColumn("lane", expr(_shard_id_sql(matrix, "item_id")))
                pairs = repartition_for_output(pairs, n_rows, "lane")
            if not only_named:
                pairs = pairs.union(co_ratings.select(pairs.columns)).distinct()
            co_ratings = co_ratings.unionByName(
                _look_up_long_history_co_ratings(matrix, pairs, n_rows)
            )
        return _aggregate_pairs(co_ratings, aggregates)

    return (
        aggregate_shards(False).union(aggregate_shards(True))
        if matrix.items.n_hot
        else aggregate_shards(False)
    )


def join_pair_aggregates(
    matrix: RatingMatrix,
    df: DataFrame,
    *aggregates: Column,
    only: Column | None = None,
    expected: float = 0,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join pair aggregates to ``df`` on its ``pair_key``; null if a pair has no common rater.

    With ``only``, just the rows whose aggregates meet that condition are kept. If the ``expected``
    number of distinct pairs is very large, all pairs in short histories are enumerated instead of
    looked up, with the same result. ``hot`` lists the skewed values of ``add_pair_hash`` in ``df``.
    """
    if expected * matrix.items.mean_size > matrix.users.short_pairs * _LOOKUPS_PER_ROW:
        aggregated = _enumerate_and_aggregate_pairs(
            matrix, aggregates, df, only_named=True
        )
    else:
        aggregated = _aggregate_pairs(_look_up_co_ratings(matrix, df), aggregates)
    aggregated, how = (
        (aggregated, "left") if only is None else (aggregated.filter(only), "inner")
    )
    max_pairs = max(expected, matrix.users.short_pairs)
    if hot is None:
        return hash_join(df, aggregated, PAIR_KEY, max_pairs, how)
    sides = add_pair_hash(df), add_pair_hash(aggregated)
    return hash_join(*sides, [*PAIR_KEY, "pair"], max_pairs, how, hot).drop("pair")


def generate_pairs_within_users(
    cells: DataFrame, partner_cells: DataFrame
) -> DataFrame:
    """Return ``(item_a, item_b, x, y)`` from a tiled join of two subsets of long histories."""
    cells = materialize(cells.selectExpr(*CELL_KEY, "rating AS x"))
    partner_cells = materialize(
        partner_cells.selectExpr("user_id", "item_id AS partner_id", "rating AS y")
    )
    paired = auto_tiled_join(cells, partner_cells, "user_id").filter(
        "item_id != partner_id"
    )
    return paired.select(*pair_key("item_id", "partner_id"), "x", "y")


def _find_shared_long_history_pairs(matrix: RatingMatrix) -> DataFrame:
    """Find the pairs that two long histories may share.

    The shorter history generates every shared pair, so each movie's longest history is skipped.
    """
    cells_with_size = matrix.users.look_up(matrix.long_cells, matrix.users.sizes)
    longest = top_per_group(cells_with_size, ["item_id"], [desc("size"), "user_id"], 1)
    shared_cells = matrix.long_cells.join(longest, CELL_KEY, "left_anti")
    return generate_pairs_within_users(shared_cells, shared_cells).select(*PAIR_KEY)


def aggregate_all_pairs(
    matrix: RatingMatrix, *aggregates: Column, lone_pairs: DataFrame | None = None
) -> DataFrame:
    """Compute the aggregates for all pairs of distinct movies with a common rater.

    Pairs whose only common rater has a long history are quadratic in number and carry little
    signal. They may be omitted unless the caller lists them in ``lone_pairs``.
    """
    named_pairs = (
        None if matrix.long_cells is None else _find_shared_long_history_pairs(matrix)
    )
    if lone_pairs is not None:
        named_pairs = named_pairs.union(lone_pairs.select(*PAIR_KEY))
    return _enumerate_and_aggregate_pairs(
        matrix, aggregates, named_pairs, only_named=False
    )
