"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage and outlives any executor, like a checkpoint. Unlike a checkpoint it
also has a true size and separate columns, which Spark uses to plan the steps that read it.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelkin.sources.files import HadoopFileSystem

_scratch_roots: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("scratch tables")
_lock = threading.RLock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which also holds Spark's checkpoints.

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    with _lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors reach."
                )
            shared_dir = tempfile.mkdtemp(prefix="reelkin-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _scratch_roots:
            _scratch_roots[app_id] = (
                f"{get_shared_dir(spark)}/reelkin-{uuid.uuid4().hex}"
            )
        return f"{_scratch_roots[app_id]}/{uuid.uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch directory, invalidating DataFrames that read from it."""
    with _lock:
        root = _scratch_roots.pop(spark.sparkContext.applicationId, None)
    if root:
        HadoopFileSystem(spark).remove_folder(root)


def release(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        with _lock:
            path = _materialized_paths.pop(df, None)
        if path:
            HadoopFileSystem(df.sparkSession).remove_folder(path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release tables materialized in the block, except those passed to the yielded ``keep``."""
    outer_tables = _scoped_tables.get([])
    inner_tables = []

    def keep(df: DataFrame) -> DataFrame:
        if df in inner_tables:
            inner_tables.remove(df)
            outer_tables.append(df)
        return df

    token = _scoped_tables.set(inner_tables)
    try:
        yield keep
    finally:
        _scoped_tables.reset(token)
        release(*inner_tables)


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back, using the ``reader`` session if given."""
    spark = reader or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    with _lock:
        _materialized_paths[materialized_df] = path
    _scoped_tables.get([]).append(materialized_df)
    return materialized_df


def materialize_with_aggregates(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute ``aggregates`` in the same pass."""
    observation = Observation()
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized_df = materialize(df.observe(observation, *agg_exprs))
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_aggregates(df, rows=count("*"))
    return materialized_df, metrics["rows"]
