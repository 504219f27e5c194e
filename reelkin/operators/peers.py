"""Peers: the other members of a user's cluster. ``members`` are ``(user_id, cluster_id)``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelkin.operators.matrix import filter_users
from reelkin.plans.ranking import rank_large_groups
from reelkin.plans.scratch import materialize
from reelkin.plans.skew import look_up, auto_tiled_join

DEFAULT_SEED = 42


def add_peer_counts(members: DataFrame, max_clusters: int) -> DataFrame:
    """Add each member's number of peers as ``n_peers``."""
    peer_counts = members.groupBy("cluster_id").agg(expr("count(*) - 1 AS n_peers"))
    return look_up(members, peer_counts, "cluster_id", max_clusters).select(
        *members.columns, "n_peers"
    )


def sample_peers(members: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample one peer per member uniformly, as ``(user_id, cluster_id, n_peers, peer_id)``.

    Members are ranked by id, and each rank is shifted by a nonzero offset hashed from the seed and
    id, modulo the cluster size. This needs one row per member regardless of cluster size and is
    deterministic across task retries. ``peer_id`` is null in single-member clusters.
    """
    members = members.select("user_id", "cluster_id")
    ranked = materialize(rank_large_groups(members, ["cluster_id"], ["user_id"]))
    offset_sql = f"pmod(xxhash64({seed}L, user_id), nullif(group_size - 1, 0))"
    sampled_ranks = ranked.selectExpr(
        "user_id",
        "cluster_id",
        "group_size - 1 AS n_peers",
        f"(rank + {offset_sql}) % group_size + 1 AS rank",
    )
    peers = ranked.selectExpr("cluster_id", "rank", "user_id AS peer_id")
    return sampled_ranks.join(peers, ["cluster_id", "rank"], "left").select(
        "user_id", "cluster_id", "n_peers", "peer_id"
    )


def find_all_peers(members: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(user_id, peer_id, cluster_id)`` for every peer of every target.

    Large clusters use a tiled join.
    """
    members = materialize(members)
    peers = members.withColumnRenamed("user_id", "peer_id")
    paired = auto_tiled_join(filter_users(members, targets), peers, "cluster_id")
    return paired.filter("user_id != peer_id").select(
        "user_id", "peer_id", "cluster_id"
    )
