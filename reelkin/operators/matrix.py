"""The sparse user-movie rating matrix that is the input to every recommender.

A *cell* is one user's mean rating of one movie. A user's cells are their *history*.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, greatest, least, lit, shiftright

from reelkin.functions.signatures import Bitmap
from reelkin.plans.blocks import estimate_block_count, partition_into_blocks
from reelkin.plans.parallel import run_concurrently, repartition_for_output
from reelkin.plans.ranking import Order, rank_large_groups, rank_small_groups
from reelkin.plans.scratch import (
    materialize,
    materialize_with_aggregates,
    get_shared_dir,
)
from reelkin.plans.skew import HotKeys, fits_broadcast, many_to_many_join, salted_join
from reelkin.plans.summaries import one_row_per_label
from reelkin.settings import HOT_KEY_ROWS, LONG_HISTORY_THRESHOLD, Setting
from reelkin.sources.schemas import MAX_RATING, MIN_RATING

CELL_KEY = ["user_id", "item_id"]


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and an in-range rating, which excludes null and NaN ratings."""
    return ratings.filter(
        "user_id IS NOT NULL AND item_id IS NOT NULL "
        f"AND rating >= {MIN_RATING}D AND rating <= {MAX_RATING}D"
    )


def clip_to_rating_scale(prediction: Column) -> Column:
    """Clip a predicted rating to the valid rating range."""
    return greatest(lit(MIN_RATING), least(lit(MAX_RATING), prediction))


def aggregate_cells(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate valid ratings per user and movie: mean ``rating``, count ``n``, sum ``stars``."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(*CELL_KEY)
        .agg(expr("count(*) AS n"), expr("sum(rating) AS stars"), *extra_aggs)
        .withColumn("rating", expr("stars / n"))
    )


def stack_axes(cells: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each row into two ``(axis, id)`` rows, one for its user and one for its movie."""
    return cells.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (axis, id)", *extra_cols
    )


def validate_matrix_shape(ratings: DataFrame, cells: DataFrame) -> DataFrame:
    """Reconcile the user, movie and rating counts as ``(check_name, expected, actual, ok)``.

    Distinct ids are counted exactly using 64-bit bitmaps, so nearby ids share one shuffled row.
    """
    sources = ("raw", "held")
    bit_mask = "shiftleft(1L, int(id & 63))"
    bitmaps = (
        stack_axes(ratings, "1L AS raw", "0L AS held")
        .union(stack_axes(cells, "0L", "n"))
        .groupBy("axis", shiftright("id", 6))
        .agg(
            *(expr(f"sum({source}) AS {source}") for source in sources),
            *(
                expr(f"bit_or(if({source} > 0, {bit_mask}, 0)) AS {source}_ids")
                for source in sources
            ),
        )
    )
    count_templates = {
        "users": "nvl(sum(bit_count({}_ids)) FILTER (WHERE axis = 'user'), 0)",
        "movies": "nvl(sum(bit_count({}_ids)) FILTER (WHERE axis = 'item'), 0)",
        "ratings": "nvl(sum({}) FILTER (WHERE axis = 'user'), 0)",
    }
    checks = {
        name: {"expected": template.format("raw"), "actual": template.format("held")}
        for name, template in count_templates.items()
    }
    results = one_row_per_label(bitmaps, "check_name", checks)
    return results.selectExpr("*", "expected = actual AS ok")


def filter_users(df: DataFrame, users: DataFrame | None) -> DataFrame:
    """Keep the rows of the given users, or all rows if ``users`` is None."""
    return (
        df
        if users is None
        else df.join(users.select("user_id"), "user_id", "left_semi")
    )


@dataclass(frozen=True)
class Axis:
    """The user or movie dimension of a matrix, with statistics on its key distribution.

    ``totals`` has one row for each of the ``count`` ids, with at least the ``size`` and ``total``
    of its cells. The ``n_hot`` hot keys each have more than ``rows_per_part`` cells, and
    ``hot_cells`` cells in total. ``short_pairs`` estimates the number of cell pairs that share a
    non-hot key.
    """

    key: str
    totals: DataFrame
    rows_per_part: int
    count: int
    n_hot: int
    n_cells: int
    hot_cells: int
    largest: int
    short_pairs: float
    mean_cell: float | None

    @classmethod
    def measure(
        cls, cells: DataFrame, key: str, hot_key_threshold: Setting, *extra_aggs: str
    ) -> "Axis":
        """Compute statistics per ``key``, adding the SQL ``extra_aggs`` to ``totals``."""
        threshold = hot_key_threshold.of(cells.sparkSession)
        aggregates = map(
            expr, ["count(*) AS size", "sum(rating) AS total", *extra_aggs]
        )
        totals, stats = materialize_with_aggregates(
            cells.groupBy(key).agg(*aggregates),
            count=expr("count(*)"),
            n_hot=expr(f"count_if(size > {threshold})"),
            n_cells=expr("nvl(sum(size), 0)"),
            hot_cells=expr(f"nvl(sum(if(size > {threshold}, size, 0)), 0)"),
            largest=expr("nvl(max(size), 0)"),
            short_pairs=expr(
                f"nvl(sum(if(size > {threshold}, 0, pow(size, 2) / 2)), 0)"
            ),
            mean_cell=expr("sum(total) / sum(size)"),
        )
        return cls(key, totals, threshold, **stats)

    @property
    def mean_size(self) -> float:
        return self.n_cells / max(self.count, 1)

    @property
    def sizes(self) -> DataFrame:
        return self.totals.select(self.key, "size")

    @cached_property
    def hot(self) -> HotKeys | None:
        return (
            HotKeys.from_sizes(self.sizes, self.key, self.rows_per_part)
            if self.n_hot
            else None
        )

    def look_up(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        n_values: int | None = None,
    ) -> DataFrame:
        """Join ``df`` to a narrow ``lookup_df`` that has at most one row per id.

        The lookup table is broadcast if it fits. Otherwise hot keys are salted, assuming that
        ``df`` has the same skew as the cells.
        """
        if fits_broadcast(lookup_df, self.count if n_values is None else n_values):
            return df.join(broadcast(lookup_df), self.key, how)
        return salted_join(df, lookup_df, [self.key], self.hot, how)


def _measure(cells: DataFrame) -> list[Axis]:
    item_aggs = [
        "sum(rating * rating) AS squares",
        "min(rating) < max(rating) AS varies",
        "sum(stars) / sum(n) AS mean_rating",
    ]
    return run_concurrently(
        cells.sparkSession,
        lambda: Axis.measure(cells, "user_id", LONG_HISTORY_THRESHOLD),
        lambda: Axis.measure(cells, "item_id", HOT_KEY_ROWS, *item_aggs),
    )


class RatingMatrix:
    """A sparse matrix with one row per user and rated movie, plus skew statistics.

    The statistics are computed once. Operators use them to decide what to broadcast, and to split
    hot keys (very popular movies and very long histories) across tasks only when there are any.
    """

    def __init__(self, cells: DataFrame, axes: tuple[Axis, Axis] | None = None):
        """``cells`` must have the ``aggregate_cells`` schema and be cheap to read repeatedly."""
        self.cells = cells
        self.spark = cells.sparkSession
        self.users, self.items = axes or _measure(cells)

    @classmethod
    def of(cls, ratings: DataFrame) -> "RatingMatrix":
        """Build the matrix from raw ratings.

        The cells are stored sorted by user, so a per-user aggregation shuffles about one row per
        user regardless of the number of files. Range partitioning still splits a very long history
        across tasks.
        """
        partitioned = (
            filter_valid_ratings(ratings)
            .select(*CELL_KEY, "rating")
            .repartitionByRange(*CELL_KEY)
        )
        return cls(
            materialize(aggregate_cells(partitioned).sortWithinPartitions(*CELL_KEY))
        )

    @property
    def n_cells(self) -> int:
        return self.users.n_cells

    @property
    def seen(self) -> DataFrame:
        """The distinct ``(user_id, item_id)`` pairs that have a rating."""
        return self.cells.select(*CELL_KEY)

    def seen_by(self, users: DataFrame | None) -> DataFrame:
        """Return ``seen`` for the given users, or for all users if ``users`` is None.

        The users are counted explicitly because Spark's own size estimate can lead it to shuffle
        all cells for just a few users.
        """
        if users is None:
            return self.seen
        users = users.select("user_id")
        return self.users.look_up(self.seen, users, "left_semi", users.count())

    @property
    def mean(self) -> float | None:
        """The mean of all cells."""
        return self.items.mean_cell

    def with_unit_movies(self) -> "RatingMatrix":
        """L2-normalize each movie's vector so that dot products are cosine similarities.

        The axes are reused, so their totals still describe the unnormalized ratings.
        """
        cells = self.items.look_up(
            self.cells, self.items.totals.select("item_id", "squares")
        )
        normalized = cells.selectExpr(*CELL_KEY, "rating / sqrt(squares) AS rating")
        return RatingMatrix(normalized, (self.users, self.items))

    def by_history_length(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into short-history and long-history rows (None if no history is long)."""
        users = self.users
        if not users.n_hot:
            return df, None
        hot_users = users.sizes.filter(f"size > {users.rows_per_part}").select(
            "user_id"
        )
        return (
            users.look_up(df, hot_users, "left_anti", users.n_hot),
            users.look_up(df, hot_users, "left_semi", users.n_hot),
        )

    def _cells_with_raters(self) -> tuple[DataFrame, DataFrame | None]:
        rater_counts = self.items.sizes.withColumnRenamed("size", "raters")
        cells = self.items.look_up(self.cells.select(*CELL_KEY, "rating"), rater_counts)
        return self.by_history_length(cells)

    @property
    def bitmap(self) -> Bitmap:
        return Bitmap.for_sets_of(self.users.mean_size)

    @cached_property
    def histories(self) -> DataFrame:
        """One row per short history: ``(user_id, size, items, ratings, raters)`` plus its bitmap.

        The arrays are sorted by the movie's rater count and then by its id, both descending.
        """
        cells, _ = self._cells_with_raters()
        sorted_cells_expr = (
            "sort_array(collect_list(struct(raters, item_id, rating)), false) AS cells"
        )
        return materialize(
            repartition_for_output(cells, self.n_cells, "user_id")
            .groupBy("user_id")
            .agg(expr(sorted_cells_expr), *self.bitmap.aggregates())
            .selectExpr(
                "user_id",
                "bigint(size(cells)) AS size",
                "cells.item_id AS items",
                "cells.rating AS ratings",
                "cells.raters",
                *self.bitmap.columns,
            )
        )

    @cached_property
    def long_cells(self) -> DataFrame | None:
        """The cells of users excluded from ``histories``, with each movie's ``raters`` count."""
        return materialize(self._cells_with_raters()[1]) if self.users.n_hot else None

    @cached_property
    def user_blocks(self) -> DataFrame:
        """The cells' rating counts, partitioned into blocks by user.

        Unlike a written table, a checkpoint preserves one block per partition across iterations.
        """
        get_shared_dir(self.spark)
        cells = self.cells.select(*CELL_KEY, "n")
        return partition_into_blocks(
            cells, estimate_block_count(self.spark, self.n_cells)
        ).checkpoint()

    def with_each_cell(
        self, df: DataFrame, cells: DataFrame, n_rows: int | None = None
    ) -> DataFrame:
        """Join a narrow, materialized ``df`` to ``cells`` many-to-many on ``user_id``."""
        n_rows = df.count() if n_rows is None else n_rows
        estimated_rows = self.n_cells + n_rows * self.users.mean_size
        return many_to_many_join(
            cells, df, "user_id", estimated_rows, self.users.hot, n_rows
        )

    def sum_up_per_user(
        self,
        item_arrays: DataFrame,
        n_entries: int,
        agg_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Left join the cells to ``item_arrays`` on ``item_id`` and apply a per-user aggregation.

        The arrays have at most ``n_entries`` entries in total. Each is sent whole to the task that
        holds the user's other cells, so its entries are aggregated locally and never shuffled
        individually.
        """
        fanout = 1 + n_entries / max(self.items.count, 1)

        def join_and_aggregate(
            cells: DataFrame, n_cells: int, *partition_keys: str
        ) -> DataFrame:
            if fits_broadcast(item_arrays, n_entries):
                cells = repartition_for_output(cells, n_cells * fanout, *partition_keys)
                return agg_fn(cells.join(broadcast(item_arrays), "item_id", "left"))
            cells = salted_join(cells, item_arrays, ["item_id"], self.items.hot, "left")
            return agg_fn(
                repartition_for_output(cells, n_cells * fanout, *partition_keys)
            )

        short_cells, long_cells = self.by_history_length(self.cells)
        result = join_and_aggregate(short_cells, self.n_cells, "user_id")
        if long_cells is None:
            return result
        salted_cells = self.users.hot.divide(long_cells, "part")
        return result.union(
            join_and_aggregate(salted_cells, self.users.hot_cells, "user_id", "part")
        )

    def rank_per_user(
        self, df: DataFrame, order: Order, by: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``rank`` and ``group_size`` per user and ``by`` columns.

        Assumes that no group is larger than the longest user history.
        """
        rank_fn = rank_large_groups if self.users.n_hot else rank_small_groups
        return rank_fn(df, ["user_id", *by], order)
