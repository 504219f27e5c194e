"""Bucketed output tables, which let a micro-batch read only the rows for its keys.

Keys are hashed into buckets, and the output store sorts the table's files by bucket. Filtering on
the batch's buckets then lets Parquet skip the rest of the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    pmod,
    xxhash64,
)

from reelkin.plans.scratch import materialize_with_aggregates
from reelkin.plans.skew import look_up
from reelkin.sources.output import BUCKET_COLUMN, Output, Upsert

_NUM_BUCKETS = 4096


def add_bucket_column(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn(
        BUCKET_COLUMN, pmod(xxhash64(key), lit(_NUM_BUCKETS)).cast("int")
    )


def build_bucketed_upsert(
    key: str,
    rows: DataFrame,
    merge_keys: Sequence[str],
    deleted: DataFrame | None = None,
) -> Upsert:
    """Build an ``Upsert`` for a table bucketed by ``key``, which must be one of ``merge_keys``."""
    return Upsert(
        add_bucket_column(rows, key),
        [BUCKET_COLUMN, *merge_keys],
        deleted and add_bucket_column(deleted, key),
    )


class BatchKeys:
    """The distinct values of ``key`` in a micro-batch; ``count`` is the number of values."""

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self._values, aggregates = materialize_with_aggregates(
            add_bucket_column(rows.select(key).distinct(), key),
            count=count("*"),
            buckets=concat_ws(
                ", ", lit("-1"), collect_set(col(BUCKET_COLUMN).cast("string"))
            ),
        )
        self.count = aggregates["count"]
        self._buckets = aggregates["buckets"]

    def rows_of(self, output: Output, table: str) -> DataFrame:
        """Return the rows matching these keys from ``table``, which must be bucketed by ``key``."""
        pruned_df = (
            output.read(table)
            .filter(f"{BUCKET_COLUMN} IN ({self._buckets})")
            .drop(BUCKET_COLUMN)
        )
        matched_df = look_up(
            pruned_df, self._values.select(self.key), self.key, self.count, "left_semi"
        )
        return matched_df.select(pruned_df.columns)
