"""Tests for execution plans: partitioning, skew handling, pruning and scratch storage."""

import re
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc

from reelkin.cli import discover_jobs
from reelkin.jobs import matrix as matrix_jobs
from reelkin.operators import neighbors
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.pairs import aggregate_all_pairs
from reelkin.plans.ranking import rank_large_groups, rank_small_groups, add_running_sums
from reelkin.plans.scratch import (
    materialize,
    release_scratch,
    scratch_scope,
    get_shared_dir,
)
from reelkin.plans.skew import HotKeys, hash_join, salted_join
from reelkin.settings import BROADCAST_HOT_KEYS, HOT_KEY_ROWS
from reelkin.sources.lines import read_lines
from reelkin.sources.schemas import TABLES
from tests.datasets import make_ratings
from tests.support import (
    configured,
    count_max_task_rows,
    rows,
)


@pytest.fixture
def many_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which key 7 holds more than half of the rows."""
    return spark.range(600).selectExpr(
        "id AS row_id", "if(id % 2 = 0, 7, id % 31) AS key"
    )


def make_matrix(spark, histories: dict) -> RatingMatrix:
    return RatingMatrix.of(
        spark.createDataFrame(make_ratings(histories), TABLES["ratings"])
    )


def test_large_group_ranking_matches_window_ranking(skewed, many_partitions):
    args = skewed, ["key"], [desc("row_id")]
    assert rows(rank_large_groups(*args)) == rows(rank_small_groups(*args))


def test_running_sums_span_range_partitions(spark, many_partitions):
    summed_df, totals = add_running_sums(spark.range(100), ["id"], so_far=col("id"))
    assert rows(summed_df) == [(n, n * (n + 1) // 2) for n in range(100)]
    assert totals == {"so_far": 4950}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_reduces_skew_and_matches_plain_join(
    spark, skewed, tight_limits, many_partitions, how
):
    right_df = spark.range(20).selectExpr("id div 2 AS key", "id AS value")
    plain_df = skewed.join(right_df, "key", how)
    salted_df = salted_join(skewed, right_df, ["key"], HotKeys.of(skewed, "key"), how)
    assert rows(salted_df) == rows(plain_df)
    assert (
        how == "left_anti"
        or count_max_task_rows(salted_df) < count_max_task_rows(plain_df) * 0.6
    )


def test_all_hot_keys_are_salted_above_broadcast_limit(spark, skewed, tight_limits):
    with configured(spark, {BROADCAST_HOT_KEYS.key: 1, HOT_KEY_ROWS.key: 3}):
        hot_keys = HotKeys.of(skewed, "key")
    salt_counts_df = (
        hot_keys.divide(skewed).groupBy("key").agg(count_distinct("salt").alias("n"))
    )
    assert hot_keys.hottest and min(n for _, n in rows(salt_counts_df)) > 1
    keys_df = spark.range(31).toDF("key")
    assert rows(salted_join(skewed, keys_df, ["key"], hot_keys)) == rows(
        skewed.join(keys_df, "key")
    )


def test_large_hash_join_splits_hot_key_across_tasks(spark, tight_limits):
    left_df = spark.range(6000).selectExpr(
        "id AS row_id", "if(id % 2 = 0, 0, id) AS key"
    )
    right_df = spark.range(7000).toDF("key")
    joined_df = hash_join(
        left_df, right_df, ["key"], 7000, hot=HotKeys.of(left_df, "key")
    )
    assert count_max_task_rows(hash_join(left_df, right_df, ["key"], 7000)) >= 3000
    assert joined_df.count() == 6000 and count_max_task_rows(joined_df) < 700


def test_neighbor_search_is_linear_with_popular_items_and_duplicate_histories(spark):
    """Half the users overlap only on two popular movies; the rest have identical histories."""
    unique_histories = {user: [1, 2, 1000 + user] for user in range(1000)}
    duplicate_histories = {user: [1, 2, 3, 4, 5] for user in range(1000, 2000)}
    pair_counts = []
    original_method = neighbors._NeighborSearch._met

    def record_pair_count(*args) -> DataFrame:
        pair_counts.append(
            original_method(*args).select("user_id", "other_id").distinct().count()
        )
        return original_method(*args)

    with mock.patch.object(neighbors._NeighborSearch, "_met", record_pair_count):
        nearest_df = neighbors.nearest_users(
            make_matrix(spark, unique_histories | duplicate_histories)
        )
    assert rows(nearest_df.select("neighbor_id").distinct()) == [
        (0,),
        (1,),
        (1000,),
        (1001,),
    ]
    assert 0 < sum(pair_counts) <= 4 * 2000


def test_long_history_is_not_expanded_into_all_pairs(spark, tight_limits):
    matrix = make_matrix(spark, {1: range(3000), 2: [5, 6, 7]})
    pair_counts_df = aggregate_all_pairs(matrix, count("*").alias("n_common"))
    assert rows(pair_counts_df) == [(5, 6, 2), (5, 7, 2), (6, 7, 2)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    matrix_jobs.item_rating_slice(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(rating,1.0\)", plan)
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    for name, numbers in ("a.dat", range(1, 301)), ("b.dat", range(301, 311)):
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        lines_df = read_lines(spark, f"{tmp_path}/*.dat")
    assert rows(lines_df, "line_id", "line") == [
        (number, str(number)) for number in range(1, 311)
    ]


def test_scratch_uses_shared_dir_and_cleanup_preserves_other_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (shared_dir / "someone-elses").mkdir()
    assert all(
        str(shared_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )
    release_scratch(spark)
    assert (shared_dir / "someone-elses").exists() and not list(
        shared_dir.glob("reelkin-*")
    )


def test_scratch_scope_releases_tables_unless_retained(spark):
    with scratch_scope() as retain:
        temp_df = materialize(spark.range(3))
        retained_df = retain(materialize(temp_df))
        files = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (temp_df, retained_df)
        ]
    assert [file.exists() for file in files] == [False, True]
    assert retained_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
