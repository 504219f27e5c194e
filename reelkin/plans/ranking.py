"""Ranking and running sums that avoid sending a whole table or a large group to a single task."""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from reelkin.plans.scratch import materialize, materialize_with_aggregates
from reelkin.settings import HOT_KEY_ROWS

Order = Sequence[Column | str]

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def top_per_group(
    frame: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn("rank", rank).filter(f"rank <= {n}")


def _partition_by_range(frame: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows and materialize them, since sampled boundaries can vary by run."""
    partitioned_df = frame.repartitionByRange(*order)
    return materialize(partitioned_df.withColumn("range_id", spark_partition_id()))


def add_running_sums(
    frame: DataFrame, order: Order, at_most: float = math.inf, **value_cols: Column
) -> tuple[DataFrame, dict]:
    """Add running sums over a total ``order`` and return the DataFrame and the grand totals.

    Each range partition is summed independently, then offset by the total of the preceding ones.
    Only those totals, one row per partition, are collected to the driver. If ``at_most``, a known
    upper bound on the row count, is small, a single partition is used.
    """
    running_window = (
        Window.partitionBy("range_id").orderBy(*order).rowsBetween(*_RUNNING_FRAME)
    )
    sum_exprs = {name: F.sum(value) for name, value in value_cols.items()}
    if at_most < HOT_KEY_ROWS.of(frame.sparkSession):
        single_partition_df = frame.repartition(1).withColumn(
            "range_id", spark_partition_id()
        )
        running_sums = {
            name: sum_expr.over(running_window) for name, sum_expr in sum_exprs.items()
        }
        totals = {
            name: coalesce(sum_expr, lit(0)) for name, sum_expr in sum_exprs.items()
        }
        return materialize_with_aggregates(
            single_partition_df.withColumns(running_sums).drop("range_id"), **totals
        )

    partitioned_df = _partition_by_range(frame, order)
    agg_exprs = [sum_expr.alias(name) for name, sum_expr in sum_exprs.items()]
    range_totals = (
        partitioned_df.groupBy("range_id").agg(*agg_exprs).toArrow().sort_by("range_id")
    )
    offsets = {"range_id": range_totals["range_id"]}
    totals = {}
    for name in value_cols:
        *prefix_sums, totals[name] = accumulate(
            range_totals[name].to_pylist(), initial=0
        )
        offsets[name] = pa.array(prefix_sums, range_totals[name].type)

    running_sums = {
        name: col(name) + sum_expr.over(running_window)
        for name, sum_expr in sum_exprs.items()
    }
    offsets_df = broadcast(frame.sparkSession.createDataFrame(pa.table(offsets)))
    return (
        partitioned_df.join(offsets_df, "range_id")
        .withColumns(running_sums)
        .drop("range_id"),
        totals,
    )


def add_row_index(
    frame: DataFrame, order: Order, at_most: float = math.inf
) -> tuple[DataFrame, int]:
    """Add a 0-based ``position`` column and return the DataFrame and its row count."""
    indexed_df, totals = add_running_sums(frame, order, at_most, position=lit(1))
    return indexed_df.withColumn("position", expr("position - 1")), totals["position"]


def rank_small_groups(frame: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add a 1-based ``rank`` and ``group_size`` for groups known to fit in a single task."""
    group_window = Window.partitionBy(*keys).orderBy(*order)
    return frame.select(
        "*",
        row_number().over(group_window).cast("long").alias("rank"),
        count("*")
        .over(group_window.rowsBetween(*_UNBOUNDED_FRAME))
        .alias("group_size"),
    )


def rank_large_groups(frame: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add a 1-based ``rank`` and ``group_size`` for groups of any size. Keys must be non-null.

    Rows are ranked locally within each range partition. Only a partition's first and last group
    can span other partitions, so the broadcast offsets have at most two rows per partition.
    """
    partitioned_df = _partition_by_range(frame, [*keys, *order])
    local_keys = ["range_id", *keys]
    group_window = Window.partitionBy(*keys).orderBy("range_id")
    offsets_df = (
        partitioned_df.groupBy(*local_keys)
        .count()
        .withColumn(
            "before",
            F.sum("count").over(group_window.rowsBetween(*_RUNNING_FRAME))
            - col("count"),
        )
        .withColumn(
            "whole", F.sum("count").over(group_window.rowsBetween(*_UNBOUNDED_FRAME))
        )
        .filter("whole > count")
        .drop("count")
    )
    ranked_df = rank_small_groups(partitioned_df, local_keys, order).join(
        broadcast(offsets_df), local_keys, "left"
    )
    return ranked_df.selectExpr(
        *frame.columns,
        "rank + coalesce(before, 0) AS rank",
        "coalesce(whole, group_size) AS group_size",
    )
