"""Streaming job that serves recommendation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, nvl, nvl2

from reelkin.operators.catalogue import join_titles
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.popularity import recommend_popular_unseen
from reelkin.operators.recommenders import Offers
from reelkin.plans.skew import look_up
from reelkin.sources.dataset import Dataset
from reelkin.sources.output import Append, Output
from reelkin.streaming.lookups import BatchKeys, add_bucket_column
from reelkin.streaming.runner import process_available_batches

# Null-safe join key: the struct also matches anonymous visitors, whose user ID is null.
_VISITOR_EXPR = "struct(user_id) AS visitor"


def _stage_recommendations(matrix: RatingMatrix, output: Output) -> None:
    """Stage ``(user_id, item_id, source)`` for known users and record the cold-start fallback."""
    personalized = Offers.from_nearest(matrix).picks("pearson")
    recommendations = (
        matrix.users.sizes.join(recommend_popular_unseen(matrix, 1), "user_id", "left")
        .join(
            personalized.selectExpr("user_id", "item_id AS personal"), "user_id", "left"
        )
        .selectExpr(
            "user_id",
            "nvl(personal, item_id) AS item_id",
            "nvl2(personal, 'personal', nvl2(item_id, 'popular', 'none')) AS source",
        )
    )
    output.stage(picks=add_bucket_column(recommendations, "user_id"))
    most_popular = matrix.items.sizes.orderBy(desc("size"), "item_id").first()
    output.note(most_seen=most_popular and most_popular.item_id)


def stream_serve_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append one response per request to ``answers``, deduplicating retries however late they are.

    ``source`` is ``personal`` if the nearest-user recommender has a result, ``popular`` for the
    fallback to the most popular movie the user has not rated, and ``none`` otherwise.
    Recommendations for all users are precomputed once and stored in ``picks``, so each batch only
    looks up the requesting users.
    """
    dataset = Dataset(spark, data_dir)
    output = Output(spark, out_dir)

    def compute_changes(batch_df: DataFrame) -> dict:
        if "picks" not in output:
            _stage_recommendations(RatingMatrix.of(dataset.ratings()), output)
        user_keys = BatchKeys(batch_df, "user_id")
        fallback_item_id = output.notes["most_seen"]
        recommendations = user_keys.rows_of(output, "picks").selectExpr(
            _VISITOR_EXPR, "item_id", "source"
        )
        keyed_requests = batch_df.selectExpr("*", _VISITOR_EXPR)
        fallback_cols = {
            "item_id": nvl2("source", "item_id", lit(fallback_item_id)),
            "source": nvl(
                "source", lit("none" if fallback_item_id is None else "popular")
            ),
        }
        responses = look_up(
            keyed_requests, recommendations, "visitor", user_keys.count, "left"
        ).withColumns(fallback_cols)
        with_titles = join_titles(responses, dataset.movies())
        return {
            "answers": Append(
                with_titles.select(*batch_df.columns, "item_id", "title", "source")
            )
        }

    requests = dataset.stream("rec_requests").select("request_id", "user_id")
    process_available_batches(
        requests.dropDuplicates(["request_id"]), output, compute_changes
    )
    return output.read("answers")
