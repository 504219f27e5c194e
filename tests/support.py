"""Test helpers for writing input tables and comparing results against DuckDB or NumPy."""

import importlib
import importlib.util
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from reelkin import settings
from reelkin.cli import Job
from reelkin.jobs.shared_sql import STORED_CELLS
from reelkin.sources.schemas import TABLES

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
}

# Thresholds low enough that a few hundred rows trigger the plans meant for very large datasets.
TIGHT_LIMITS = {
    settings.ROWS_PER_TASK.key: 400,
    settings.HOT_KEY_ROWS.key: 12,
    settings.LONG_HISTORY_THRESHOLD.key: 15,
    settings.LARGE_GROUP_THRESHOLD.key: 2,
    settings.BROADCAST_ROWS.key: 0,
    settings.BROADCAST_COORDINATES.key: 120,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def configured(spark: SparkSession, values: dict):
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    columns = [column.split() for column in TABLES[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables, create the remaining ones empty, and return the data directory."""
    for table in TABLES:
        write_rows(
            data_dir / f"{table}.parquet" / "first.parquet",
            table,
            tables.get(table, []),
        )
    return str(data_dir)


def run_reference_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def get_reference_sql(job: Job) -> str | None:
    """Return the job's reference query from its sibling ``_sql`` module, or None if it has none."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual_table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        name for name in actual_table.column_names if name not in float_columns
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual_table, expected = actual_table.sort_by(sort_keys), expected.sort_by(
        sort_keys
    )
    assert (
        actual_table.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns:
        assert actual_table[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual_table[name], expected[name], rtol=0, atol=2e-9, err_msg=name
        )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    df = df.select(*columns) if columns else df
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def count_max_task_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows read, written and shuffled by Spark jobs run inside the block.

    The yielded counter is populated only after the block exits.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage for job in jobs for stage in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(),
                written=stage.outputRecords(),
                shuffled=stage.shuffleWriteRecords(),
            )


@dataclass
class DenseMatrix:
    """Dense user-by-movie rating matrix, with both axes sorted by ID and 0 for unrated entries."""

    users: list[int]
    items: list[int]
    ratings: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, data_dir: str, cells: str = STORED_CELLS) -> "DenseMatrix":
        table = run_reference_query(data_dir, f"WITH {cells} FROM cells")
        users, row_idx = np.unique(table["user_id"], return_inverse=True)
        items, col_idx = np.unique(table["item_id"], return_inverse=True)
        ratings, counts = np.zeros((2, len(users), len(items)))
        ratings[row_idx, col_idx], counts[row_idx, col_idx] = (
            table["rating"],
            table["n"],
        )
        return cls(users.tolist(), items.tolist(), ratings, counts)

    @property
    def seen(self) -> np.ndarray:
        return self.counts > 0


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] * 1.0 - other_points[None, :, :]) ** 2).sum(axis=2)
