"""Readers for a job's input directory of Parquet tables, delimited text files, or both."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.settings import FILES_PER_BATCH
from reelkin.sources import lines
from reelkin.sources.files import HadoopFileSystem
from reelkin.sources.output import Output
from reelkin.sources.schemas import TABLES

Targets = Sequence[int] | DataFrame | None
Assignments = DataFrame | str | None

# Fallback text files, used when a Parquet table or its raw lines table is missing.
TEXT_FILES = {
    "ratings": "ratings*.dat",
    "movies": "movies*.dat",
    "user_profiles": "users*.dat",
}

# If present, these files take precedence over the ratings text files as incoming rating lines.
DELIVERY_FILES = "delivery*.dat"


class Dataset:
    """Reads ``<folder>/<table>.parquet``, a file or a directory, with its declared schema.

    Missing tables fall back to text files, so a directory with only text files is enough. When
    ratings, movies or profiles use this fallback, an invalid line raises an error unless the job
    passes an ``Output`` as ``quarantine``. ``text`` overrides the session's ``TextFormat``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        quarantine: Output | None = None,
        **text,
    ):
        self.spark, self._quarantine = spark, quarantine
        self.folder = str(data_dir).rstrip("/")
        self.text = lines.TextFormat.of(spark, **text)
        self._files = HadoopFileSystem(spark)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _has(self, table: str) -> bool:
        return self._files.exists(self._path(table))

    def _table(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table]).parquet(self._path(table))

    def _text(self, pattern: str, binary: bool = False) -> DataFrame:
        return lines.read_lines(self.spark, f"{self.folder}/{pattern}", binary)

    def rating_lines(self) -> DataFrame:
        if self._has("rating_lines"):
            return self._table("rating_lines")
        delivery_file = self._files.last_match(f"{self.folder}/{DELIVERY_FILES}")
        return self._text(DELIVERY_FILES if delivery_file else TEXT_FILES["ratings"])

    def movie_lines(self) -> DataFrame:
        if self._has("movie_lines"):
            return self._table("movie_lines")
        return self._text(TEXT_FILES["movies"], binary=True)

    def user_lines(self) -> DataFrame:
        if self._has("user_lines"):
            return self._table("user_lines")
        return self._text(TEXT_FILES["user_profiles"])

    def parsed_ratings(self) -> tuple[DataFrame, dict[str, int]]:
        """Return the parsed rating lines and counts from ``lines.materialize_parsed_lines``."""
        parsed_df = lines.parse_rating_lines(self.rating_lines(), self.text)
        return lines.materialize_parsed_lines(parsed_df, self.text.strict)

    def parsed_movies(self) -> tuple[DataFrame, dict[str, int]]:
        parsed_df = lines.parse_movie_lines(self.movie_lines(), self.text)
        return lines.materialize_parsed_lines(parsed_df, self.text.strict)

    def parsed_users(self) -> tuple[DataFrame, dict[str, int]]:
        parsed_df = lines.parse_user_lines(self.user_lines(), self.text)
        return lines.materialize_parsed_lines(parsed_df, self.text.strict)

    def _stand_in(self, table: str, parser: Callable) -> DataFrame:
        lines_df = self._text(TEXT_FILES[table], binary=table == "movies")
        strict = self.text.strict or self._quarantine is None
        parsed_df, counts = lines.materialize_parsed_lines(
            parser(lines_df, self.text), strict
        )
        if not strict:
            self._quarantine.stage(
                **{f"rejected_{table}": lines.select_rejected_lines(parsed_df)}
            )
            self._quarantine.note(**{f"n_rejected_{table}": counts["n_rejected"]})
        return parsed_df

    def ratings(self) -> DataFrame:
        if self._has("ratings"):
            return self._table("ratings")
        return lines.select_accepted_ratings(
            self._stand_in("ratings", lines.parse_rating_lines)
        )

    def movies(self) -> DataFrame:
        if self._has("movies"):
            return self._table("movies")
        parsed_df = self._stand_in("movies", lines.parse_movie_lines)
        return lines.build_catalogue(parsed_df).drop("line_id")

    def user_profiles(self) -> DataFrame:
        if self._has("user_profiles"):
            return self._table("user_profiles")
        parsed_df = self._stand_in("user_profiles", lines.parse_user_lines)
        return lines.build_user_profiles(parsed_df).drop("age_band")

    def targets(self, user_ids: Targets = None) -> DataFrame:
        """Return the distinct ``user_ids``, defaulting to users who requested a recommendation."""
        return to_target_users_df(
            self.spark, self._table("rec_requests") if user_ids is None else user_ids
        )

    def movie_pairs(self) -> DataFrame:
        """Return the distinct movie pairs to compare, preserving the order within each pair."""
        pairs_df = self._table("movie_pairs")
        return pairs_df.filter("item_a IS NOT NULL AND item_b IS NOT NULL").distinct()

    def featured_movies(self) -> DataFrame:
        return self._table("featured_movies")

    def stream(self, table: str) -> DataFrame:
        """Read a Parquet table as a streaming file source."""
        reader = self.spark.readStream.schema(TABLES[table])
        reader = reader.option("maxFilesPerTrigger", FILES_PER_BATCH.of(self.spark))
        if self._files.is_folder(self._path(table)):
            return reader.parquet(self._path(table))
        # The file source rejects a path to a single file but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")


def to_target_users_df(
    spark: SparkSession, user_ids: Iterable[int] | DataFrame | None
) -> DataFrame | None:
    """Return a DataFrame of distinct ``user_id`` values. None (all users) is passed through."""
    if user_ids is None:
        return None
    if not isinstance(user_ids, DataFrame):
        user_ids = spark.createDataFrame(
            pa.table({"user_id": pa.array(user_ids, pa.int64())})
        )
    return user_ids.select("user_id").dropna().distinct()


def load_assignments(spark: SparkSession, assignments: Assignments) -> DataFrame | None:
    """Load ``(user_id, cluster_id)`` from a DataFrame, a Parquet path or an output store path.

    An output store must have an ``assignments`` table. None is passed through. Rows with nulls are
    dropped, and a user in several clusters gets the lowest ``cluster_id``.
    """
    if assignments is None:
        return None
    if not isinstance(assignments, DataFrame):
        store = Output(spark, assignments)
        path = str(assignments)
        assignments = (
            store.read("assignments") if store.version else spark.read.parquet(path)
        )
    valid_df = assignments.select("user_id", "cluster_id").dropna()
    return valid_df.groupBy("user_id").agg(F.min("cluster_id").alias("cluster_id"))
