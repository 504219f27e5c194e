"""End-to-end tests for the recommendation jobs, from text files to an output directory."""

import numpy as np
import pytest
from reelkin.jobs.shared_sql import CELLS, RATING_LINES
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.recommenders import Offers
from reelkin.sources.dataset import Dataset
from reelkin.sources.output import Output
from tests.datasets import WORKED_EXAMPLE, as_line, make_ratings
from tests.support import DenseMatrix, rows

DELIVERED_CELLS_CTE = f"{RATING_LINES}, rated AS (FROM delivered), {CELLS}"


@pytest.fixture(scope="module")
def text_dir(tmp_path_factory) -> str:
    """Write the worked example as text files, with fake titles and one malformed line per file."""
    data_dir = tmp_path_factory.mktemp("text")
    lines = [*map(as_line, make_ratings(WORKED_EXAMPLE)), "1::40::nine::0"]
    (data_dir / "ratings.dat").write_text("\n".join(lines))
    movies = [
        "10::Ten (1990)::War",
        "30::Thirty::War",
        "40::Café (1994)::Drama",
        "50::short",
    ]
    (data_dir / "movies.dat").write_text("\r\n".join(movies), encoding="latin-1")
    return str(data_dir)


def test_worked_example_with_given_peers(spark, text_dir):
    peers = {1: 2, 2: 1, 4: 3, 5: None, 6: 7}
    neighbors_df = spark.createDataFrame(peers.items(), ["user_id", "neighbor_id"])
    ratings_df = Dataset(spark, text_dir, quarantine=Output(spark)).ratings()
    candidates = Offers.from_links(RatingMatrix.of(ratings_df), neighbors_df)
    recommendations_df = candidates.picks("mean", "euclidean", "cosine")
    assert rows(recommendations_df, "user_id", "metric", "item_id", "score") == [
        (1, "cosine", 40, 2.326578),
        (1, "euclidean", 40, 12.903931),
        (1, "mean", 50, 3.75),
        (4, "cosine", 30, 3.082573),
        (4, "euclidean", 30, 28.331371),
        (4, "mean", 30, 3.0),
        (6, "cosine", 100, 0.0),
        (6, "euclidean", 100, 3.162278),
        (6, "mean", 100, 3.0),
    ]
    with pytest.raises(ValueError, match="manhattan"):
        candidates.picks("manhattan")


def brute_force_recommendation(
    dense: DenseMatrix, user: int, peer: int | None, metric: str
) -> tuple:
    """Return the expected ``(item_id, score)``, computed from the dense matrix."""
    if peer is None:
        return None, None
    user_seen, peer_seen = (
        dense.seen[dense.users.index(user_id)] for user_id in (user, peer)
    )
    metric_fns = {
        "euclidean": lambda x, y: np.linalg.norm(x - y),
        "cosine": lambda x, y: x @ y / np.linalg.norm(x) / np.linalg.norm(y),
        "pearson_filled": lambda x, y: np.corrcoef(x, y)[0, 1],
    }
    scores = {}
    for item_idx in np.flatnonzero(peer_seen & ~user_seen):
        vector = dense.ratings[:, item_idx]
        if metric == "mean":
            score = np.average(vector, weights=dense.counts[:, item_idx])
        else:
            score = sum(
                metric_fns[metric](vector, seen) for seen in dense.ratings.T[user_seen]
            )
        scores[dense.items[item_idx]] = round(score, 6)
    best_item = (min if metric == "euclidean" else max)(
        scores, key=scores.get, default=None
    )
    return best_item, pytest.approx(scores.get(best_item), abs=1e-6)


def assert_peers_are_from_the_same_cluster(recommendations: list) -> None:
    clusters = {row.user_id: row.cluster_id for row in recommendations}
    for row in recommendations:
        peers = {
            user
            for user, cluster_id in clusters.items()
            if cluster_id == row.cluster_id
        } - {row.user_id}
        assert row.peer_id in (peers or {None})
