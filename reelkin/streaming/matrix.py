"""Streaming jobs that maintain the ratings, the rating matrix and its derived tables.

No watermark is set, so late ratings are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, struct

from reelkin.functions import measures
from reelkin.operators.catalogue import join_titles
from reelkin.operators.matrix import (
    CELL_KEY,
    RatingMatrix,
    aggregate_cells,
    filter_valid_ratings,
)
from reelkin.operators.pairs import PAIR_KEY
from reelkin.operators.similarity import compute_pair_statistics
from reelkin.plans.scratch import materialize, materialize_with_count
from reelkin.plans.skew import broadcast_if_fits
from reelkin.sources import lines
from reelkin.sources.dataset import Dataset
from reelkin.sources.output import Append, Output, Upsert
from reelkin.streaming.lookups import BatchKeys, build_bucketed_upsert
from reelkin.streaming.runner import process_available_batches


def stream_load_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append deduplicated valid ratings to ``ratings`` and rejected lines to ``quarantine``."""
    dataset = Dataset(spark, data_dir)
    parsed = lines.parse_rating_lines(dataset.stream("rating_lines"), dataset.text)
    rejection_col = expr(
        "if(status = 'ok', NULL, struct(line_id, file_name, line, status)) AS refused"
    )
    deduplicated = parsed.select(*lines.RATING_COLUMNS, rejection_col).dropDuplicates()

    def compute_changes(batch_df: DataFrame) -> dict:
        rejected_df = batch_df.filter("refused IS NOT NULL").select("refused.*")
        if dataset.text.strict:
            lines.materialize_parsed_lines(rejected_df, strict=True)
        return {
            "ratings": Append(batch_df.filter("refused IS NULL").drop("refused")),
            "quarantine": Append(rejected_df),
        }

    output = Output(spark, out_dir)
    process_available_batches(deduplicated, output, compute_changes)
    return output.read("ratings")


def stream_rating_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the mean and latest rating per user and movie in the ``cells`` table.

    Null timestamps are treated as the oldest, and ties are broken by the highest rating.
    """
    latest = F.max(struct("ts", "rating")).alias("latest")
    cells = aggregate_cells(
        Dataset(spark, data_dir).stream("ratings"), latest
    ).selectExpr(
        *CELL_KEY, "n", "rating", "latest.ts AS last_ts", "latest.rating AS last_rating"
    )
    output = Output(spark, out_dir)
    process_available_batches(
        cells, output, lambda batch_df: {"cells": Upsert(batch_df, CELL_KEY)}
    )
    return output.read("cells")


def stream_item_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``item_means``, the mean ratings that the cluster recommender uses as scores."""
    dataset = Dataset(spark, data_dir)
    output = Output(spark, out_dir)
    means = (
        filter_valid_ratings(dataset.stream("ratings"))
        .groupBy("item_id")
        .agg(count("*").alias("n_ratings"), avg("rating").alias("mean_rating"))
    )

    def compute_changes(batch_df: DataFrame) -> dict:
        with_titles = join_titles(batch_df, dataset.movies())
        updates = with_titles.select("item_id", "title", "n_ratings", "mean_rating")
        return {"item_means": Upsert(updates, ["item_id"])}

    process_available_batches(means, output, compute_changes)
    return output.read("item_means")


def _explode_pair_items(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(item_a, item_b)) AS item_id")


def stream_pair_pearson(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the Pearson ``correlations`` of the tracked movie pairs as ratings change.

    A pair is recomputed from the stored ``cells`` when either of its movies is rated. Subtracting
    old values from running sums would be cheaper, but would accumulate rounding errors.
    Ratings of other movies are not stored, so changing the pairs requires a new output directory.
    """
    dataset = Dataset(spark, data_dir)
    output = Output(spark, out_dir)

    def compute_changes(batch_df: DataFrame) -> dict:
        output.stage(cells=build_bucketed_upsert("item_id", batch_df, CELL_KEY))
        rated_items = batch_df.select("item_id").distinct()
        tracked_pairs = dataset.movie_pairs()
        pairs_by_side = (
            tracked_pairs.join(rated_items.toDF(key), key).select(*PAIR_KEY)
            for key in PAIR_KEY
        )
        affected_pairs = materialize(DataFrame.union(*pairs_by_side).distinct())
        cells = BatchKeys(_explode_pair_items(affected_pairs), "item_id").rows_of(
            output, "cells"
        )
        matrix = RatingMatrix(materialize(cells))
        pair_stats = compute_pair_statistics(
            matrix, affected_pairs, measures.pearson()
        ).filter("n_common > 0")
        updates = pair_stats.select(
            *PAIR_KEY, "n_common", measures.round_metric("corr").alias("corr")
        )
        return {"correlations": Upsert(updates, PAIR_KEY)}

    tracked_items = broadcast_if_fits(
        *materialize_with_count(_explode_pair_items(dataset.movie_pairs()).distinct())
    )
    process_available_batches(
        aggregate_cells(
            dataset.stream("ratings").join(tracked_items, "item_id", "left_semi")
        ),
        output,
        compute_changes,
    )
    return output.read("correlations")
