"""Join strategies for skewed keys."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from reelkin.plans.parallel import repartition_for_output
from reelkin.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregates,
)
from reelkin.settings import (
    BROADCAST_HOT_KEYS,
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    ROWS_PER_TASK,
)

# Narrow rows use little memory in a hash table, so a task may hold a multiple of ROWS_PER_TASK.
_HASH_JOIN_LOAD_FACTOR = 2

# Bytes of string data that count as one extra narrow row against the broadcast threshold.
_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class HotKeys:
    """Values of ``key`` too frequent for one task, with a salt bucket count (``parts``) for each.

    Salting one side with ``divide`` and replicating the other with ``copy`` preserves every match
    in a join on key and salt. A hot key table too large to broadcast is shuffle-joined instead,
    and that join is itself salted on the ``hottest`` keys.
    """

    key: str
    table: DataFrame
    hottest: "HotKeys | None" = None

    @classmethod
    def from_sizes(
        cls, key_counts_df: DataFrame, key: str, rows_per_bucket: int
    ) -> "HotKeys | None":
        """Select the hot keys from ``(key, size)`` rows, or return None if there are none."""
        hot_keys_df, n_hot_keys = materialize_with_count(
            key_counts_df.filter(col("size") > rows_per_bucket).select(
                key, ceil(col("size") / rows_per_bucket).alias("parts")
            )
        )
        broadcast_limit = BROADCAST_HOT_KEYS.of(key_counts_df.sparkSession)
        if n_hot_keys <= broadcast_limit:
            return cls(key, broadcast(hot_keys_df)) if n_hot_keys else None
        hottest_df = materialize(
            hot_keys_df.orderBy(desc("parts"), key).limit(broadcast_limit)
        )
        return cls(key, hot_keys_df, cls(key, broadcast(hottest_df)))

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, at_most: float = math.inf
    ) -> "HotKeys | None":
        """Detect hot keys by counting ``rows``, unless the upper bound ``at_most`` rules them out."""
        rows_per_bucket = HOT_KEY_ROWS.of(rows.sparkSession)
        if at_most <= rows_per_bucket:
            return None
        return cls.from_sizes(
            rows.groupBy(key).agg(count("*").alias("size")), key, rows_per_bucket
        )

    def divide(self, rows: DataFrame, salt_col: str = "salt") -> DataFrame:
        """Salt each row by hashing its ID columns, which is deterministic across task retries."""
        hash_cols = [
            name for name in rows.columns if name.endswith("_id")
        ] or rows.columns
        return self._salted(rows, salt_col, pmod(xxhash64(*hash_cols), self._parts()))

    def copy(self, rows: DataFrame, salt_col: str = "salt") -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        return self._salted(
            rows, salt_col, explode(sequence(lit(0), self._parts() - 1))
        )

    @staticmethod
    def _parts() -> Column:
        return expr("coalesce(n_parts, 1)")

    def _salted(self, rows: DataFrame, salt_col: str, salt_expr: Column) -> DataFrame:
        hot_keys_df, join_keys = self.table, [self.key]
        if self.hottest:
            join_keys.append("list_salt")
            rows = self.hottest.divide(rows, "list_salt")
            hot_keys_df = self.hottest.copy(hot_keys_df, "list_salt")
        joined_df = rows.join(
            hot_keys_df.withColumnRenamed("parts", "n_parts"), join_keys, "left"
        )
        return joined_df.withColumn(salt_col, salt_expr).drop("n_parts", *join_keys[1:])


def fits_broadcast(df: DataFrame, rows: int) -> bool:
    """Return whether a narrow table with a known bound of ``rows`` rows can be broadcast."""
    return rows <= BROADCAST_ROWS.of(df.sparkSession)


def measure_size_in_rows(df: DataFrame, *string_cols: str) -> int:
    """Estimate the size of ``df``, including ``string_cols``, as a number of narrow rows."""
    row_weight = 1 + octet_length(concat_ws("", *string_cols)) / _BYTES_PER_ROW
    return math.ceil(df.agg(F.sum(row_weight)).first()[0] or 0)


def broadcast_if_fits(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``df`` if it fits. Otherwise the join shuffles and AQE splits skewed partitions."""
    return broadcast(df) if fits_broadcast(df, rows) else df


def hash_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    n_right: float,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Shuffle hash join two large tables. ``right`` has at most ``n_right`` rows, one per key.

    If the session has too few shuffle partitions to hold those rows in memory, both sides are
    repartitioned. AQE does not split those partitions, so pass the left side's ``hot`` keys.
    """
    if hot:
        salted_dfs = hot.divide(left), hot.copy(right)
        return hash_join(*salted_dfs, [*join_keys, "salt"], n_right, how).drop("salt")
    spark = left.sparkSession
    effective_rows = n_right / _HASH_JOIN_LOAD_FACTOR
    if effective_rows > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ) * ROWS_PER_TASK.of(spark):
        left = repartition_for_output(left, effective_rows, *join_keys)
        right = repartition_for_output(right, effective_rows, *join_keys)
    return left.join(right.hint("shuffle_hash"), join_keys, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    hot: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Join with the left side's ``hot`` keys salted. Supports inner and all left join types."""
    if hot is None:
        return left.join(right, join_keys, how)
    return (
        hot.divide(left).join(hot.copy(right), [*join_keys, "salt"], how).drop("salt")
    )


def look_up(
    rows: DataFrame, lookup_df: DataFrame, key: str, n_values: int, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table of ``n_values`` narrow rows, one per key.

    Uses a broadcast join if the table fits and a salted join otherwise.
    """
    if fits_broadcast(lookup_df, n_values):
        return rows.join(broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, [key], HotKeys.of(rows, key), how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    rows: float,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, balancing about ``rows`` output rows across tasks.

    A key that is hot on both sides is salted in two dimensions, forming a grid of tiles, so no
    task receives all of its rows from either side.
    """
    salt_cols = []
    if hot_left:
        left = hot_left.divide(left, "tile_row")
        right = hot_left.copy(right, "tile_row")
        salt_cols.append("tile_row")
    if hot_right:
        left = hot_right.copy(left, "tile_column")
        right = hot_right.divide(right, "tile_column")
        salt_cols.append("tile_column")
    left = repartition_for_output(left, rows, key, *salt_cols)
    right = repartition_for_output(right, rows, key, *salt_cols)
    return left.join(right.hint("merge"), [key, *salt_cols]).drop(*salt_cols)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    rows: float,
    hot_left: HotKeys | None,
    n_right: int,
) -> DataFrame:
    """Join to ``n_right`` narrow, materialized rows, by broadcast if possible or else by tiling.

    Keys that are hot on either side are redistributed first, so their fan-out never happens in
    the task that reads them.
    """
    hot_right = HotKeys.of(right, key, n_right)
    if hot_right or not fits_broadcast(right, n_right):
        return tiled_join(left, right, key, rows, hot_left, hot_right)
    if hot_left:
        left = repartition_for_output(hot_left.divide(left), rows, key, "salt").drop(
            "salt"
        )
    return left.join(broadcast(right), key)


def auto_tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a tiled join of two materialized tables, using key counts to fit each tile in a task."""
    key_counts_df, stats = materialize_with_aggregates(
        left.groupBy(key)
        .agg(count("*").alias("n_left"))
        .join(right.groupBy(key).agg(count("*").alias("n_right")), key),
        rows=expr("nvl(sum(double(n_left) * n_right), 0)"),
        n_left=expr("nvl(max(n_left), 0)"),
        n_right=expr("nvl(max(n_right), 0)"),
    )
    tile_size = math.isqrt(ROWS_PER_TASK.of(left.sparkSession))

    def find_hot_keys(count_col: str) -> HotKeys | None:
        if stats[count_col] <= tile_size:
            return None
        return HotKeys.from_sizes(
            key_counts_df.withColumnRenamed(count_col, "size"), key, tile_size
        )

    return tiled_join(
        left,
        right,
        key,
        stats["rows"],
        find_hot_keys("n_left"),
        find_hot_keys("n_right"),
    )
