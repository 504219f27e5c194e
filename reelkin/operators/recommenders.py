"""Recommenders that combine neighbour search, candidate generation and scoring."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from reelkin.functions.measures import round_score
from reelkin.operators.candidates import generate_candidates, join_neighbor_ratings
from reelkin.operators.matrix import CELL_KEY, RatingMatrix, filter_users
from reelkin.operators.neighbors import most_similar_users, nearest_users
from reelkin.operators.peers import sample_peers
from reelkin.operators.scoring import (
    select_top_candidates,
    rank_candidates,
    score_candidates,
)
from reelkin.operators.similarity import most_similar_items
from reelkin.plans.parallel import repartition_for_output
from reelkin.plans.ranking import top_per_group
from reelkin.plans.scratch import materialize, materialize_with_count


@dataclass(frozen=True)
class Offers:
    """Candidate movies from one neighbour per user, ready to be scored with any metric."""

    matrix: RatingMatrix
    links: DataFrame
    candidates: DataFrame

    @classmethod
    def from_links(cls, matrix: RatingMatrix, links: DataFrame) -> "Offers":
        """Generate candidates from ``links``, with at most one ``neighbor_id`` per ``user_id``."""
        links, n_links = materialize_with_count(links)
        candidates = generate_candidates(
            matrix, links.select("user_id", "neighbor_id"), n_links
        )
        return cls(matrix, links, materialize(candidates))

    @classmethod
    def from_nearest(
        cls, matrix: RatingMatrix, targets: DataFrame | None = None
    ) -> "Offers":
        return cls.from_links(matrix, nearest_users(matrix, 1, targets))

    @classmethod
    def from_cluster_peers(
        cls,
        matrix: RatingMatrix,
        members: DataFrame,
        seed: int,
        targets: DataFrame | None = None,
    ) -> "Offers":
        """Link each target user to a random peer in ``members`` with the same ``cluster_id``."""
        peers = sample_peers(members, seed)
        links = peers.selectExpr("user_id", "cluster_id", "peer_id AS neighbor_id")
        return cls.from_links(matrix, filter_users(links, targets))

    def ranked(self, *metrics: str) -> DataFrame:
        """Return every candidate with its ``metric``, ``score`` and ``rank``."""
        scores = score_candidates(self.matrix, self.candidates, *metrics)
        return rank_candidates(self.matrix, scores)

    def picks(self, *metrics: str) -> DataFrame:
        """Return each user's top candidate as ``(user_id, metric, neighbor_id, item_id, score)``."""
        top_candidates = select_top_candidates(
            score_candidates(self.matrix, self.candidates, *metrics)
        )
        return top_candidates.select(
            "user_id", "metric", "neighbor_id", "item_id", "score"
        )


# Seen movies get this weight so that the score filter drops them, which avoids an anti join.
_EXCLUSION_WEIGHT = "double('-inf')"


def _select_top_voted_items(votes: DataFrame, n: int) -> DataFrame:
    """Sum the vote ``weight`` per user and movie, and return each user's top ``n`` movies."""
    totals = votes.groupBy(*CELL_KEY).agg(
        expr("count(*) AS n_votes"), expr("sum(weight) AS score")
    )
    scored = totals.filter(f"score > {_EXCLUSION_WEIGHT}").withColumn(
        "score", round_score("score")
    )
    return top_per_group(scored, ["user_id"], [desc("score"), "item_id"], n)


def recommend_from_neighbor_votes(
    matrix: RatingMatrix, n: int, k: int, targets: DataFrame | None = None
) -> DataFrame:
    """Return each target's top ``n`` movies by the weighted ratings of ``k`` most similar users."""
    links, n_links = materialize_with_count(most_similar_users(matrix, k, targets))
    neighbor_ratings = join_neighbor_ratings(matrix, links, n_links)
    votes = neighbor_ratings.selectExpr(*CELL_KEY, "similarity * rating AS weight")
    votes = votes.union(
        matrix.seen_by(targets).selectExpr(*CELL_KEY, _EXCLUSION_WEIGHT)
    )
    if not matrix.users.n_hot:
        # Each user's votes fit in one task, so one shuffle serves both aggregation and ranking.
        votes = repartition_for_output(
            votes, n_links * matrix.users.mean_size, "user_id"
        )
    return _select_top_voted_items(votes, n)


def recommend_from_similar_items(
    matrix: RatingMatrix, n: int, n_similar_items: int
) -> DataFrame:
    """Return each user's top ``n`` movies by summed cosine over their seen movies' neighbours."""
    similar_item_lists = materialize(
        most_similar_items(matrix, n_similar_items)
        .groupBy("item_id")
        .agg(expr("collect_list(struct(similar_item_id AS item_id, cosine)) AS listed"))
        .withColumn(
            "listed",
            expr(
                f"array_append(listed, struct(item_id, {_EXCLUSION_WEIGHT} AS cosine))"
            ),
        )
    )

    def aggregate_votes(cells: DataFrame) -> DataFrame:
        votes = cells.selectExpr("user_id", "inline(listed) AS (item_id, weight)")
        return _select_top_voted_items(votes, n)

    return matrix.sum_up_per_user(
        similar_item_lists, matrix.items.count * (n_similar_items + 1), aggregate_votes
    )
