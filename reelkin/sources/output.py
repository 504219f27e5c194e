"""A versioned output directory with atomic commits across its Parquet tables.

Every write goes to a new subdirectory. A small JSON manifest, written last, lists the
subdirectories that make up each table. Readers use the latest manifest, so a job that fails midway
leaves the previous version intact, and a rerun produces one complete output. Nothing is
overwritten or deleted. Concurrent writers to the same directory are not supported.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from reelkin.plans.parallel import run_concurrently
from reelkin.plans.ranking import top_per_group
from reelkin.plans.scratch import new_scratch_path
from reelkin.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

# Upserts are merged on read until this many are pending; the next one compacts the table.
MAX_PENDING_UPSERTS = 16

# This many appended parts in the same tier are compacted into one part in the next tier.
MAX_EQUAL_PARTS = 16

# Tables with this column are clustered and sorted by it on write, to enable data skipping.
BUCKET_COLUMN = "bucket"


@dataclass(frozen=True)
class Replace:
    """Replace the table's contents with ``rows``, optionally partitioned by ``partition_by``."""

    rows: DataFrame
    partition_by: str | list[str] | None = None
    format: str = "parquet"
    compression: str | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert or update ``rows`` by ``keys``, and delete the keys in ``deleted``."""

    rows: DataFrame
    keys: Sequence[str]
    deleted: DataFrame | None = None

    def as_changes(self, sequence_number: int) -> DataFrame:
        changes_df = self.rows.withColumn("_deleted", lit(False))
        if self.deleted is not None:
            tombstones_df = self.deleted.select(*self.keys, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return changes_df.withColumn("_number", lit(sequence_number))


Change = DataFrame | Replace | Append | Upsert


def _apply_changes(
    base_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    latest_df = top_per_group(changes_df, keys, [desc("_number"), "_deleted"], 1)
    unchanged_df = base_df.join(changes_df, list(keys), "left_anti").select(
        base_df.columns
    )
    return unchanged_df.unionByName(
        latest_df.filter("NOT _deleted").select(base_df.columns)
    )


def _rebalance_by_bucket(df: DataFrame) -> DataFrame:
    if BUCKET_COLUMN not in df.columns:
        return df
    return df.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(BUCKET_COLUMN)


class Output:
    """Versioned tables in ``out_dir``, or in a new scratch directory if none is given.

    Staged tables and notes are visible to this instance immediately, and to other readers after
    ``commit``. With ``start_empty``, the next version inherits nothing from the previous one.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str | None = None, start_empty: bool = False
    ):
        self.spark = spark
        self.folder = str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark)
        self._files = HadoopFileSystem(spark)
        manifest_path = self._files.last_match(f"{self.folder}/_versions/*.json")
        manifest = (
            json.loads(self._files.read_text(manifest_path)) if manifest_path else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict = {} if start_empty else manifest.get("notes", {})
        self._tables: dict = {} if start_empty else manifest.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def paths(self, table: str) -> list[str]:
        """Return the table's data directories, excluding pending upserts."""
        return [f"{self.folder}/{part}" for part in self._tables[table]["parts"]]

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of the table. Later changes do not affect the returned DataFrame."""
        entry = self._tables[table]
        schema = StructType.fromJson(entry["schema"])
        base_df = self.spark.read.load(
            self.paths(table), entry["format"], schema
        ).select(schema.names)
        if not entry["upserts"]:
            return base_df
        reader = self.spark.read.schema(
            schema.add("_deleted", "boolean").add("_number", "integer")
        )
        changes_df = reader.parquet(
            *(f"{self.folder}/{part}" for part in entry["upserts"])
        )
        return _apply_changes(base_df, changes_df, entry["keys"])

    def stage(self, **changes: Change) -> None:
        """Write changes to several tables concurrently. A plain DataFrame means ``Replace``."""
        write_tasks = (
            partial(self._write, table, change) for table, change in changes.items()
        )
        self._tables.update(zip(changes, run_concurrently(self.spark, *write_tasks)))

    def withdraw(self, *tables: str) -> None:
        """Drop tables from the next version, keeping their files for readers of older versions."""
        for table in tables:
            self._tables.pop(table, None)

    def note(self, **notes) -> None:
        """Record small metadata values in the manifest, such as settings and summary metrics."""
        log.info("%s: %s", self.folder, notes)
        self.notes.update(notes)

    def commit(self) -> None:
        """Atomically publish all staged changes as a new version."""
        manifest = {
            "version": self.version + 1,
            "notes": self.notes,
            "tables": self._tables,
        }
        self._files.create_text(
            f"{self.folder}/_versions/{manifest['version']:08d}.json",
            json.dumps(manifest, indent=1),
            draft_path=f"{self.folder}/_versions/{uuid.uuid4().hex}.draft",
        )
        self.version += 1

    def conclude(self, table: str, **metrics: Column) -> DataFrame:
        """Record aggregate ``metrics`` of a staged table as notes, commit, and return the table."""
        df = self.read(table)
        if metrics:
            self.note(**dict(zip(metrics, df.agg(*metrics.values()).first())))
        self.commit()
        return df

    def publish(self, **changes: Change) -> DataFrame:
        """Stage and commit ``changes``, and return the first of the changed tables."""
        self.stage(**changes)
        return self.conclude(next(iter(changes)))

    def _append(self, entry: dict, df: DataFrame, part: str) -> dict:
        """Append a part, merging the latest parts into it whenever a compaction tier fills up.

        Merges cascade like carries in a base-``MAX_EQUAL_PARTS`` counter, keeping part counts low.
        """
        n_appends = quotient = entry.get("appends", 1) + 1
        n_retained = len(entry["parts"])
        while quotient % MAX_EQUAL_PARTS == 0:
            n_retained, quotient = (
                n_retained - (MAX_EQUAL_PARTS - 1),
                quotient // MAX_EQUAL_PARTS,
            )
        if paths_to_compact := [
            f"{self.folder}/{old_part}" for old_part in entry["parts"][n_retained:]
        ]:
            df = df.union(self.spark.read.schema(df.schema).parquet(*paths_to_compact))
        _rebalance_by_bucket(df).write.parquet(f"{self.folder}/{part}")
        return entry | {
            "parts": [*entry["parts"][:n_retained], part],
            "appends": n_appends,
        }

    def _write(self, table: str, change: Change) -> dict:
        """Write one change to a new subdirectory and return the table's updated manifest entry."""
        part = f"{table}/{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder}/{part}"
        entry = self._tables.get(table)
        match change:
            case DataFrame():
                change = Replace(change)
            case Append() | Upsert() if entry is None:
                change = Replace(change.rows)
            case Append():
                return self._append(entry, change.rows, part)
            case Upsert():
                changes_df = change.as_changes(len(entry["upserts"]))
                if len(entry["upserts"]) < MAX_PENDING_UPSERTS:
                    _rebalance_by_bucket(changes_df).write.parquet(path)
                    return entry | {
                        "upserts": [*entry["upserts"], part],
                        "keys": list(change.keys),
                    }
                change = Replace(
                    _apply_changes(self.read(table), changes_df, change.keys)
                )
        options = {"compression": change.compression} if change.compression else {}
        writer = _rebalance_by_bucket(change.rows).write
        writer.save(path, change.format, partitionBy=change.partition_by, **options)
        schema = change.rows.schema.jsonValue()
        return {
            "format": change.format,
            "schema": schema,
            "parts": [part],
            "upserts": [],
        }
