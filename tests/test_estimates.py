"""Test that approximate jobs stay within their stated error bounds of the exact results."""

import numpy as np
import pytest

from reelkin.jobs import reports, similar_users
from reelkin.jobs.shared_sql import USABLE_RATINGS
from tests.support import DenseMatrix, run_reference_query, rows, squared_distances

EXACT_COUNTS_SQL = f"""
WITH {USABLE_RATINGS}
SELECT period, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_movies, count(DISTINCT (user_id, item_id)) AS n_cells
FROM (SELECT *, unnest(['all', CASE WHEN ts BETWEEN 1 AND 2147483647
    THEN strftime(make_timestamp(ts * 1000000), '%Y-%m') ELSE 'unknown' END]) AS period FROM rated)
GROUP BY period ORDER BY period"""


@pytest.mark.parametrize("slack", [1.1, 2.0])
def test_approx_neighbors_are_within_approximation_factor(spark, awkward_dir, slack):
    dense = DenseMatrix.of(awkward_dir)
    distances = np.sqrt(squared_distances(dense.seen, dense.seen))
    np.fill_diagonal(distances, np.inf)
    actual = rows(similar_users.approx_user_knn(spark, awkward_dir, slack=slack))
    assert [row[:2] for row in actual] == list(zip(dense.users, dense.seen.sum(axis=1)))
    for user_distances, (_, _, neighbor, distance) in zip(distances, actual):
        assert (
            distance
            == user_distances[dense.users.index(neighbor)]
            <= slack * user_distances.min()
        )


def test_approx_distinct_counts_are_within_tolerance(spark, larger_sample_dir):
    actual = rows(reports.approx_distinct_counts(spark, larger_sample_dir))
    exact = [
        tuple(r.values())
        for r in run_reference_query(larger_sample_dir, EXACT_COUNTS_SQL).to_pylist()
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for approx_row, exact_row in zip(actual, exact):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03, abs=1)


def test_approx_distinct_counts_are_zero_for_empty_input(spark, empty_dir):
    assert rows(reports.approx_distinct_counts(spark, empty_dir)) == [
        ("all", 0, 0, 0, 0)
    ]


def test_approx_quantiles_have_bounded_rank_error(spark, larger_sample_dir):
    seen = DenseMatrix.of(larger_sample_dir).seen
    degrees = {"user": seen.sum(axis=1), "item": seen.sum(axis=0)}
    actual = rows(reports.approx_activity_quantiles(spark, larger_sample_dir))
    assert len(actual) == 16
    for axis, percentile, degree in actual:
        values = degrees[axis]
        assert degree in values and (percentile < 100 or degree == values.max())
        assert (values < degree).mean() <= percentile / 100 + 0.002
        assert (values <= degree).mean() >= percentile / 100 - 0.002
