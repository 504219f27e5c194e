"""Tuning thresholds that control how work is partitioned. They affect query plans, never results.

Each can be overridden by setting its key in the Spark configuration.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Target number of rows a task holds, or outputs in a step that fans out its input.
ROWS_PER_TASK = Setting("spark.reelkin.rowsPerTask", 1_000_000)

# A join key, such as a movie, with more rows than this is split across tasks.
HOT_KEY_ROWS = Setting("spark.reelkin.hotKeyRows", 20_000)

# A user with more movies than this is split across tasks and never aggregated into a single row.
LONG_HISTORY_THRESHOLD = Setting("spark.reelkin.longHistory", 5_000)

# For a movie with more raters than this, user-user searches prune raters who are alike.
LARGE_GROUP_THRESHOLD = Setting("spark.reelkin.crowd", 200)

# A narrow numeric table is broadcast if its row count is known and does not exceed this.
BROADCAST_ROWS = Setting("spark.reelkin.broadcastRows", 1_000_000)

# A hot key table with more rows than this is shuffle-joined instead of broadcast.
BROADCAST_HOT_KEYS = Setting("spark.reelkin.broadcastHotKeys", 1_000_000)

# Maximum number of centroid or factor vector coordinates to broadcast or send to one task.
BROADCAST_COORDINATES = Setting("spark.reelkin.broadcastCoordinates", 10_000_000)

# A matrix with more cells than this uses block multiplication instead of joins.
JOINED_CELLS = Setting("spark.reelkin.joinedCells", 500_000)

# Approximate maximum number of cells per matrix block. A task processes two blocks at a time.
BLOCK_CELLS = Setting("spark.reelkin.blockCells", 6_000_000)

# Maximum number of input files per streaming micro-batch.
FILES_PER_BATCH = Setting("spark.reelkin.filesPerBatch", 10_000)
