"""Block-wise sparse matrix multiplication that never shuffles individual product terms.

Each side is shuffled once into compact blocks. A task then holds one left block of complete rows in
memory and streams the right blocks one at a time. Shuffle write therefore scales with the number of
cells, task memory with the block size, and shuffle read with the number of block pairs.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from reelkin.functions.sparse import (
    Block,
    build_block_arrays,
    serialize_arrays,
    deserialize_arrays,
)
from reelkin.settings import BLOCK_CELLS, JOINED_CELLS

# The right side is split into this many partitions (strips). Each produces a partial result for
# every left row, so this number must not grow with the matrix.
_NUM_STRIPS = 2

_ROWS_PER_BATCH = 100_000


def should_use_blocks(spark: SparkSession, n_cells: int, max_row_length: int) -> bool:
    """Check that a matrix is large enough to benefit from blocks and every row fits in one."""
    return n_cells > JOINED_CELLS.of(spark) and max_row_length <= BLOCK_CELLS.of(spark)


def estimate_block_count(
    spark: SparkSession, n_cells: float, tasks_per_block: int = 1
) -> int:
    """Return the number of blocks needed for ``n_cells``, rounded up to full task waves."""
    blocks_per_wave = math.ceil(spark.sparkContext.defaultParallelism / tasks_per_block)
    return blocks_per_wave * max(
        1, math.ceil(n_cells / BLOCK_CELLS.of(spark) / blocks_per_wave)
    )


def partition_into_blocks(
    cells: DataFrame,
    n_blocks: int,
    keep: Callable | None = None,
    by: str = "xxhash64(down)",
    transposed: bool = False,
    describe: Callable[[dict], dict] = dict,
) -> DataFrame:
    """Pack (row id, column id, value) cells into one ``(block, packed)`` row per partition.

    ``by`` is the partition key, a numeric SQL expression over the row id ``down`` or the column id
    ``across``. ``keep`` takes a block's three arrays and selects the cells to retain. If
    ``transposed`` is set, blocks are transposed after partitioning and before ``keep`` is applied.
    ``describe`` may add precomputed values to the arrays, so that readers need not recompute them.
    """
    column_names = (
        ["across", "down", "value"] if transposed else ["down", "across", "value"]
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        block_id = batches[0]["block"][:1]
        table = pa.Table.from_batches(batches)
        arrays = [table[name].to_numpy() for name in column_names]
        if keep:
            mask = keep(*arrays)
            arrays = [array[mask] for array in arrays]
        if len(arrays[0]):
            block = describe(build_block_arrays(*arrays))
            yield pa.record_batch(
                {"block": block_id, "packed": [serialize_arrays(**block)]}
            )

    cells = cells.toDF("down", "across", "value").selectExpr(
        "bigint(down)", "bigint(across)", "double(value)"
    )
    cells = cells.withColumn("block", expr(f"int(pmod({by}, {n_blocks}))"))
    return cells.repartitionById(n_blocks, "block").mapInArrow(
        pack_partition, "block INT, packed BINARY"
    )


def map_block_pairs(
    left: DataFrame, right: DataFrame, kernel: Callable, schema: str
) -> DataFrame:
    """Run ``kernel`` on every ``left`` block (one per partition) with each partition of ``right``.

    A right block with a block id in ``only_for`` is paired only with that left block. The kernel
    takes a ``Block`` and the right blocks' arrays, and yields lists of columns matching ``schema``.
    """
    column_names = StructType.fromDDL(schema).names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            deserialize_arrays(payload.as_py())
            for batch in batches
            for payload in batch["packed"]
        )
        if (left_arrays := next(blocks, None)) is None:
            return
        for columns in kernel(Block(left_arrays), blocks):
            yield from pa.table(columns, column_names).to_batches(_ROWS_PER_BATCH)

    # A join copies both sides into every output row. To avoid duplicating the left block, emit it
    # once ahead of the right blocks, and join those to its block id only.
    left = left.selectExpr(
        "block", "stack(2, true, packed, false, NULL) AS (is_own, own)"
    )
    only_for_expr = (
        "only_for" if "only_for" in right.columns else "int(NULL) AS only_for"
    )
    is_first_expr = f"monotonically_increasing_id() % {2**33} = 0 AS is_first"
    return (
        right.selectExpr("packed AS other", only_for_expr, is_first_expr)
        .crossJoin(left.hint("shuffle_replicate_nl"))
        .filter("if(is_own, is_first, only_for IS NULL OR only_for = block)")
        .selectExpr("if(is_own, own, other) AS packed")
        .mapInArrow(apply_kernel, schema)
    )


def compute_block_product(
    left: DataFrame,
    right: DataFrame | None,
    sizes: tuple[int, int],
    kernel: Callable,
    schema: str,
    keep: tuple[Callable | None, Callable | None] = (None, None),
    describe_others: Callable[[dict], dict] = dict,
) -> DataFrame:
    """Partition two tables of at most ``sizes`` cells into blocks and run ``map_block_pairs``.

    Callers must merge the partial results from each strip. If ``right`` is None, ``left`` is
    multiplied by its transpose, and one shuffle of its cells serves both sides.
    """
    spark = left.sparkSession
    n_left_blocks, n_right_blocks = (
        estimate_block_count(spark, size, _NUM_STRIPS) for size in sizes
    )

    if right is None:
        right = partition_into_blocks(
            left, n_left_blocks, keep[1], transposed=True, describe=describe_others
        )
    else:
        right = partition_into_blocks(
            right, n_right_blocks, keep[1], "xxhash64(across)", describe=describe_others
        )

    # Without these shuffles, every task that reads a block would pack it again.
    left = partition_into_blocks(left, n_left_blocks, keep[0]).repartitionById(
        n_left_blocks, "block"
    )
    strips = right.repartitionById(_NUM_STRIPS, col("block") % _NUM_STRIPS)
    return map_block_pairs(left, strips, kernel, schema)
