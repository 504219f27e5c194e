"""Test iterative graph operators on inputs that need many iterations to converge."""

import random

import pytest

from reelkin import settings
from reelkin.jobs.matrix import dense_core
from reelkin.operators.graph import find_connected_components
from tests.datasets import make_ratings
from tests.support import configured, rows, write_tables


@pytest.mark.parametrize("rows_per_task", [5, 1_000_000])
def test_connected_components_of_chain_star_and_pair(spark, rows_per_task):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, n) for n in range(1000, 1100)),
        (-5, -6),
        (-6, -5),
    ]
    with configured(spark, {settings.ROWS_PER_TASK.key: rows_per_task}):
        components_df = find_connected_components(
            spark.createDataFrame(edges, ["node_id", "other_id"])
        )
    assert rows(components_df) == [
        *((node, -6, 2) for node in (-6, -5)),
        *((node, 0, 300) for node in range(300)),
        *((node, 1000, 101) for node in [*range(1000, 1100), 1500]),
    ]


def test_k_core_iteratively_prunes_attached_chain(spark, tmp_path):
    core = {1: [1, 2], 2: [1, 2]}
    chain = {user: [user - 1, user] for user in range(3, 8)}
    duplicate_ratings = make_ratings({9: [1]}) * 3
    data_dir = write_tables(
        tmp_path, ratings=make_ratings(core | chain) + duplicate_ratings
    )
    core_df = dense_core(spark, data_dir, min_movies=2, min_raters=2)
    assert rows(core_df, "user_id", "item_id") == [(1, 1), (1, 2), (2, 1), (2, 2)]
