"""Tests that streaming jobs match the batch result regardless of arrival order or restarts."""

import random
from contextlib import contextmanager
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from reelkin import settings
from reelkin.cli import discover_jobs
from reelkin.sources.output import Output
from reelkin.streaming.activity import stream_rating_sessions
from reelkin.streaming.clusters import stream_cluster_updates
from reelkin.streaming.matrix import stream_load_ratings
from reelkin.streaming.serving import stream_serve_requests
from tests.datasets import make_edge_case_tables
from tests.support import (
    DenseMatrix,
    assert_same_rows,
    configured,
    run_reference_query,
    rows,
    get_reference_sql,
    write_rows,
    write_tables,
)

SOURCE_TABLE_OVERRIDES = {
    stream_load_ratings: "rating_lines",
    stream_serve_requests: "rec_requests",
}
STREAMING_JOBS = [
    job
    for name, job in discover_jobs().items()
    if "stream" in name and get_reference_sql(job)
]


def write_incremental_batches(base_dir, table: str, n_batches: int = 3):
    """Write ``table`` in random batches, yielding the data dir after each. Other tables are static."""
    tables = make_edge_case_tables()
    source_rows = tables.pop(table)
    data_dir = write_tables(base_dir, **tables)
    random.Random(1).shuffle(source_rows)
    for batch_id in range(n_batches):
        write_rows(
            base_dir / f"{table}.parquet" / f"{batch_id}.parquet",
            table,
            source_rows[batch_id::n_batches],
        )
        yield data_dir


@contextmanager
def stopped(after_commit: bool):
    """Inject a stream failure just before or just after a micro-batch is committed."""
    original_commit = Output.commit

    def failing_commit(output: Output) -> None:
        if after_commit:
            original_commit(output)
        raise OSError("stopped by the test")

    with mock.patch.object(Output, "commit", failing_commit):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_output_is_exactly_once_across_restarts(spark, tmp_path, job):
    batches = write_incremental_batches(
        tmp_path / "data", SOURCE_TABLE_OVERRIDES.get(job, "ratings")
    )
    with stopped(after_commit=True):
        job(spark, next(batches), tmp_path / "out")
    with stopped(after_commit=False):
        job(spark, next(batches), tmp_path / "out")
    data_dir = next(batches)
    result_df = job(spark, data_dir, tmp_path / "out")
    assert_same_rows(result_df, run_reference_query(data_dir, get_reference_sql(job)))


def test_each_invalid_line_is_quarantined_once(spark, tmp_path):
    lines = ["1::2::4::9", "bad", "01::2::4.0::9", "bad", "1::2::7::9"]
    for line_id, line in enumerate(lines):
        path = tmp_path / "data" / "rating_lines.parquet" / f"{line_id}.parquet"
        write_rows(path, "rating_lines", [(line_id, "a.dat", line)])
    with configured(spark, {settings.FILES_PER_BATCH.key: 2}):
        loaded_df = stream_load_ratings(spark, tmp_path / "data", tmp_path / "out")
    output = Output(spark, tmp_path / "out")
    assert rows(loaded_df) == [(1, 2, 4.0, 9)]
    assert rows(output.read("quarantine"), "line_id") == [(1,), (3,), (4,)]
    assert output.version == 3


def test_late_rating_merges_two_sessions(spark, tmp_path):
    initial_ratings = [(1, 10, 4.0, 1000), (1, 10, 4.0, 4600), (1, 20, 4.0, 6401)]
    data_dir = write_tables(tmp_path / "data", ratings=initial_ratings)
    assert stream_rating_sessions(spark, data_dir, tmp_path / "out").count() == 3
    write_rows(
        tmp_path / "data/ratings.parquet/late.parquet", "ratings", [(1, 30, 4.0, 2800)]
    )
    sessions_df = stream_rating_sessions(spark, data_dir, tmp_path / "out")
    assert rows(sessions_df) == [(1, 1000, 4600, 3, 2), (1, 6401, 6401, 1, 1)]


def test_centroids_equal_cluster_means_after_incremental_updates(spark, tmp_path):
    for data_dir in write_incremental_batches(tmp_path / "data", "ratings"):
        assignments_df = stream_cluster_updates(spark, data_dir, tmp_path / "out", k=6)
    dense = DenseMatrix.of(data_dir)
    users, labels, n_peers = map(np.array, zip(*rows(assignments_df)))
    assert users.tolist() == dense.users
    assert (n_peers == np.bincount(labels)[labels] - 1).all()

    centroids = np.zeros((6, len(dense.items)))
    for row in Output(spark, tmp_path / "out").read("centres").collect():
        centroids[row.cluster_id, dense.items.index(row.item_id)] = row.weight
    for label in set(labels):
        assert centroids[label] == pytest.approx(
            dense.counts[labels == label].mean(axis=0)
        )
