"""Streaming jobs for user activity: trending movies, user eligibility and rating sessions.

Only ratings with a valid timestamp are counted. Late ratings are never dropped, so they update
previously published results.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, when

from reelkin.functions.times import is_valid_timestamp, week_start
from reelkin.operators.matrix import CELL_KEY, filter_valid_ratings
from reelkin.plans.ranking import top_per_group
from reelkin.plans.scratch import materialize
from reelkin.sources.dataset import Dataset
from reelkin.sources.output import BUCKET_COLUMN, Append, Output, Upsert
from reelkin.sources.schemas import MIN_MOVIES_PER_USER
from reelkin.streaming.lookups import (
    BatchKeys,
    add_bucket_column,
    build_bucketed_upsert,
)
from reelkin.streaming.runner import process_available_batches

_SESSION_KEY = ["user_id", "start_ts"]


def _read_timestamped_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(Dataset(spark, data_dir).stream("ratings")).filter(
        is_valid_timestamp()
    )


def stream_trending_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, n: int = 10
) -> DataFrame:
    """Maintain each week's top ``n`` movies by distinct user count in the ``trending`` table.

    Counts never decrease, so a week's ranking can be recomputed from its previous top ``n`` and
    the updated counts.
    """
    group_keys = ["week_start", "item_id"]
    weekly_raters = _read_timestamped_ratings(spark, data_dir).select(
        week_start().alias("week_start"), *CELL_KEY
    )
    counts = (
        weekly_raters.dropDuplicates()
        .groupBy(*group_keys)
        .agg(count("*").alias("n_users"))
    )
    output = Output(spark, out_dir)

    def compute_changes(candidates: DataFrame) -> dict:
        if "trending" in output:
            candidates = candidates.unionByName(output.read("trending").drop("rank"))
            candidates = candidates.groupBy(*group_keys).agg(
                F.max("n_users").alias("n_users")
            )
        top_movies = top_per_group(
            candidates, ["week_start"], [desc("n_users"), "item_id"], n
        )
        return {
            "trending": top_movies.select("week_start", "rank", "item_id", "n_users")
        }

    process_available_batches(counts, output, compute_changes)
    return output.read("trending")


def stream_user_eligibility(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_movies: int = MIN_MOVIES_PER_USER,
) -> DataFrame:
    """Maintain each user's rated movie count, and when it reached ``min_movies``, in ``users``."""
    first_ratings = (
        _read_timestamped_ratings(spark, data_dir)
        .groupBy(*CELL_KEY)
        .agg(F.min("ts").alias("ts"))
    )
    output = Output(spark, out_dir)

    def compute_changes(batch_df: DataFrame) -> dict:
        output.stage(first_ratings=build_bucketed_upsert("user_id", batch_df, CELL_KEY))
        cells = BatchKeys(batch_df, "user_id").rows_of(output, "first_ratings")
        eligibility = top_per_group(cells, ["user_id"], ["ts"], min_movies)
        eligibility = eligibility.filter(f"rank = {min_movies}").selectExpr(
            "user_id", "ts AS eligible_ts"
        )
        counts = cells.groupBy("user_id").agg(count("*").alias("n_movies"))
        return {
            "users": Upsert(counts.join(eligibility, "user_id", "left"), ["user_id"])
        }

    process_available_batches(first_ratings, output, compute_changes)
    return output.read("users")


def _add_session_start(intervals: DataFrame, gap: int) -> DataFrame:
    """Add ``session_start``, shared by a user's intervals that are at most ``gap`` seconds apart."""
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    timeout_ts = (
        F.max("end_ts").over(user_window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    new_session_ts = when(
        timeout_ts.isNull() | (col("start_ts") > timeout_ts), col("start_ts")
    )
    return intervals.withColumn("opens", new_session_ts).select(
        *intervals.columns, F.max("opens").over(user_window).alias("session_start")
    )


def _compute_changed_sessions(
    intervals: DataFrame, output: Output, gap: int
) -> DataFrame:
    """Return the sessions that include a slot from this batch, recounting their distinct movies."""
    sessions = (
        intervals.groupBy("user_id", col("session_start").alias("start_ts"))
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("n_ratings").alias("n_ratings"),
            count("slot").alias("new_slots"),
        )
        .filter("new_slots > 0")
        .drop("new_slots")
    )
    slot_expr = expr(f"explode(sequence(start_ts div {gap}, end_ts div {gap}))")
    session_slots = sessions.withColumn("slot", slot_expr)
    slot_movies = BatchKeys(session_slots, "slot").rows_of(output, "slot_movies")
    return (
        session_slots.join(slot_movies.hint("merge"), ["user_id", "slot"])
        .groupBy(*sessions.columns)
        .agg(count_distinct("item_id").alias("n_movies"))
    )


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, gap: int = 1800
) -> DataFrame:
    """Group each user's ratings into ``sessions``, which end after more than ``gap`` idle seconds.

    Ratings are pre-aggregated into time slots of ``gap`` seconds, since a user's ratings in one
    slot always share a session. Only slots and existing sessions are merged, so the rows per user
    are bounded by the time range rather than the number of ratings. ``slot_movies`` is stored to
    recount distinct movies when sessions grow or merge.
    """
    ratings = _read_timestamped_ratings(spark, data_dir).selectExpr(
        *CELL_KEY, "ts", f"ts div {gap} AS slot"
    )
    output = Output(spark, out_dir)

    def compute_changes(batch_df: DataFrame) -> dict:
        slot_movies = batch_df.select("user_id", "slot", "item_id").distinct()
        output.stage(slot_movies=Append(add_bucket_column(slot_movies, "slot")))
        intervals = batch_df.groupBy("user_id", "slot").agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("n_ratings"),
        )
        if "sessions" in output:
            existing_sessions = (
                BatchKeys(batch_df, "user_id")
                .rows_of(output, "sessions")
                .drop("n_movies")
            )
            intervals = intervals.unionByName(
                existing_sessions, allowMissingColumns=True
            )
        intervals = materialize(_add_session_start(intervals, gap))
        sessions = _compute_changed_sessions(intervals, output, gap)
        superseded_sessions = intervals.filter(
            "slot IS NULL AND start_ts != session_start"
        )
        return {
            "sessions": build_bucketed_upsert(
                "user_id", sessions, _SESSION_KEY, deleted=superseded_sessions
            )
        }

    process_available_batches(ratings, output, compute_changes)
    return output.read("sessions").drop(BUCKET_COLUMN)
