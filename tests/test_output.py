"""Tests for publishing to the output store and for reruns of the jobs that write tables."""

from unittest import mock

import numpy as np
import pytest
from pyspark.ml.stat import Summarizer

from reelkin import settings
from reelkin.jobs import exports, ingest
from reelkin.operators.wide import to_ml_features
from reelkin.sources.output import Append, Output, Upsert
from tests.datasets import make_ratings
from tests.support import TIGHT_LIMITS, DenseMatrix, configured, rows, write_tables


@pytest.fixture
def table(spark):
    return lambda *values: spark.createDataFrame(list(values), "key INT, value STRING")


def test_staged_changes_are_invisible_until_committed(spark, tmp_path, table):
    output = Output(spark, tmp_path)
    snapshot_df = output.publish(one=table((1, "a")), other=table((2, "b")))
    output.stage(one=table((3, "c")), other=Append(table((4, "d"))))
    assert rows(Output(spark, tmp_path).read("other")) == [(2, "b")]
    output.commit()
    assert rows(Output(spark, tmp_path).read("one")) == [(3, "c")]
    assert rows(Output(spark, tmp_path).read("other")) == [(2, "b"), (4, "d")]
    assert rows(snapshot_df) == [(1, "a")]


def test_concurrent_writer_is_rejected(spark, tmp_path, table):
    first_writer = Output(spark, tmp_path)
    second_writer = Output(spark, tmp_path)
    first_writer.publish(things=table((1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.publish(things=table((2, "b")))


def test_upserts_are_consistent_across_compaction(spark, tmp_path, table):
    steps = [
        ([(1, "a"), (2, "b")], [], [(1, "a"), (2, "b")]),
        ([(2, "c"), (3, "d")], [(1, None)], [(2, "c"), (3, "d")]),
        ([(1, "e"), (2, None)], [(3, None)], [(1, "e"), (2, None)]),
        ([(4, "f")], [(2, None)], [(1, "e"), (4, "f")]),
        ([(4, "g")], [], [(1, "e"), (4, "g")]),
    ]
    with mock.patch("reelkin.sources.output.MAX_PENDING_UPSERTS", 2):
        for changed, deleted, expected in steps:
            upsert = Upsert(table(*changed), ["key"], table(*deleted))
            assert rows(Output(spark, tmp_path).publish(things=upsert)) == expected


def test_appended_parts_are_compacted(spark, tmp_path):
    part_counts = []
    with mock.patch("reelkin.sources.output.MAX_EQUAL_PARTS", 3):
        for i in range(10):
            batch_df = spark.range(i, i + 1)
            appended_df = Output(spark, tmp_path).publish(things=Append(batch_df))
            part_counts.append(len(Output(spark, tmp_path).paths("things")))
    assert rows(appended_df) == [(i,) for i in range(10)]
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]


def test_retry_after_failed_commit_writes_output_once(spark, awkward_dir, tmp_path):
    with mock.patch.object(Output, "commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        ingest.load_ratings(spark, awkward_dir, tmp_path)
    assert "ratings" not in Output(spark, tmp_path)
    n_lines = ingest.load_ratings(spark, awkward_dir, tmp_path).count()
    output = Output(spark, tmp_path)
    assert output.read("ratings").count() == output.notes["n_accepted"]
    assert output.read("quarantine").count() == n_lines - output.notes["n_accepted"] > 0


def test_file_load_is_idempotent_and_accepts_corrected_files(spark, tmp_path):
    def load(name: str, last_line: str) -> list:
        lines = [(1, "a", "1::2::9::4"), (2, "b", "2::2::3::4"), (3, "b", last_line)]
        data_dir = write_tables(tmp_path / name, rating_lines=lines)
        ingest.check_rating_files(spark, data_dir, tmp_path / "out")
        return rows(Output(spark, tmp_path / "out").read("ratings"), "user_id")

    assert load("broken", "3::2::three::4") == [(1,)]
    assert load("mended", "3::2::3::4") == [(1,), (2,), (3,)]
    assert load("again", "3::2::3::4") == [(1,), (2,), (3,)]


@pytest.mark.parametrize("width", [40, 1000])
def test_wide_export_matches_dense_matrix(spark, awkward_dir, tmp_path, width):
    dense = DenseMatrix.of(awkward_dir)
    sparse_df = exports.rating_matrix_wide(
        spark, awkward_dir, tmp_path, sheet_width=width
    )
    assert rows(sparse_df) == [
        (
            user,
            *(
                list(values[seen])
                for values in (np.array(dense.items), ratings, counts)
            ),
        )
        for user, seen, ratings, counts in zip(
            dense.users, dense.seen, dense.ratings, dense.counts
        )
    ]
    matrices = {
        "ratings": np.where(dense.seen, dense.ratings, None),
        "counts": dense.counts,
    }
    for sheet, start in enumerate(range(0, len(dense.items), width)):
        cols = slice(start, start + width)
        for name, matrix in matrices.items():
            sheet_df = exports.read_sheet(Output(spark, tmp_path), name, sheet)
            assert sheet_df.columns == ["user_id", *map(str, dense.items[cols])]
            assert rows(sheet_df) == [
                (user, *row) for user, row in zip(dense.users, matrix[:, cols])
            ]


@pytest.mark.parametrize(
    "job, table",
    [(exports.user_vectors, "vectors"), (exports.rating_matrix_wide, "matrix")],
)
def test_tight_limits_do_not_change_published_tables(
    spark, awkward_dir, tmp_path, job, table
):
    job(spark, awkward_dir, tmp_path / "usual")
    with configured(spark, TIGHT_LIMITS | {settings.ROWS_PER_TASK.key: 50}):
        job(spark, awkward_dir, tmp_path / "tight")
    expected, actual = (
        rows(Output(spark, tmp_path / name).read(table)) for name in ("usual", "tight")
    )
    assert actual == expected
    assert [user for user, *_ in expected] == DenseMatrix.of(awkward_dir).users


def test_stored_vectors_load_into_spark_ml(spark, awkward_dir, tmp_path):
    exports.user_vectors(spark, awkward_dir, tmp_path)
    output = Output(spark, tmp_path)
    dense = DenseMatrix.of(awkward_dir)
    assert rows(output.read("positions")) == list(enumerate(dense.items))
    for binary, expected in (False, dense.counts), (True, dense.seen):
        vectors_df = to_ml_features(output.read("vectors"), binary)
        (sums,) = vectors_df.select(Summarizer.sum(vectors_df["features"])).first()
        assert sums.toArray() == pytest.approx(expected.sum(axis=0))


def test_seen_matrix_handles_many_featured_movies(spark, tmp_path):
    ratings = make_ratings({1: [5, 5, 19_999, 30_000], 2: [30_000]})
    data_dir = write_tables(
        tmp_path, ratings=ratings, featured_movies=enumerate(range(20_000))
    )
    flags_df = exports.seen_matrix(spark, data_dir)
    assert flags_df.count() == flags_df.drop("seen").distinct().count() == 2 * 20_000
    assert rows(flags_df.filter("seen != 0")) == [(1, 5, 1), (1, 19_999, 1)]
