"""Tests against hand-computed results. All rows, including the invalid ones, are synthetic."""

import pytest

from reelkin.jobs import audits, ingest, similar_users
from tests.datasets import NAN, make_ratings
from tests.support import rows, write_tables


def test_load_users_keeps_latest_record_and_nulls_unknown_codes(spark, tmp_path):
    lines = [
        "1::M::25::3::11111",
        " 01 ::f::56:: 20 ::00501::x",
        "2::X::26::21::",
        "3::F::1::0",
    ]
    users_df = ingest.load_users(
        spark, write_tables(tmp_path, user_lines=enumerate(lines))
    )
    assert rows(users_df) == [
        (1, "F", 56, "56+", 20, "00501"),
        (2, None, None, None, None, None),
    ]


def test_ratings_audit_counts_violations_per_rule(spark, tmp_path):
    ratings = [
        (1, 5, 4.0, 9),
        (1, 5, 4.0, 9),
        (1, 5, 3.5, 0),
        (None, 6, NAN, 9),
        (2, 5, 6.0, None),
    ]
    data_dir = write_tables(
        tmp_path, ratings=ratings, movies=[(5,)], user_profiles=[(1,)]
    )
    audit_df = audits.audit_ratings(spark, data_dir).filter("n_total = 5")
    assert dict(rows(audit_df, "rule", "n_rows")) == {
        "missing_id": 1,
        "missing_rating": 1,
        "off_scale": 1,
        "not_whole": 1,
        "bad_ts": 2,
        "unknown_movie": 1,
        "unknown_user": 1,
        "exact_copy": 1,
        "rated_again": 2,
    }


def test_catalogue_audit_reports_each_violation(spark, tmp_path):
    movies = [
        (1, "Fine (1990) ", "War| Drama"),
        (2, " ", "|"),
        (3, "Late (199)", "war"),
    ]
    data_dir = write_tables(
        tmp_path, movies=movies, ratings=make_ratings({1: [1, 3, 3, 4]})
    )
    assert rows(audits.audit_catalogue(spark, data_dir)) == [
        (2, "never_rated", 0),
        (2, "no_genre", 0),
        (2, "no_title", 0),
        (3, "no_year", 2),
        (3, "unknown_genre", 2),
        (4, "not_listed", 1),
    ]


def test_duplicates_match_within_one_edit_and_are_not_transitive(spark, tmp_path):
    titles = [
        "A Heat (1995)",
        "a  HEAT (1995)",
        "A Hat (1995)",
        "A Cat (1995)",
        "A Heat (1996)",
    ]
    duplicates_df = audits.duplicate_movies(
        spark, write_tables(tmp_path, movies=enumerate(titles))
    )
    assert rows(duplicates_df) == [(1, 0, 0), (2, 0, 1), (3, 2, 1)]


def test_user_knn_ranks_self_first_when_included(spark, tmp_path):
    data_dir = write_tables(tmp_path, ratings=make_ratings({1: [1, 2], 2: [1, 2, 3]}))
    assert rows(similar_users.user_knn(spark, data_dir, include_self=True)) == [
        (1, 0, 1, 0.0, 2),
        (1, 1, 2, 1.0, 2),
        (2, 0, 2, 0.0, 3),
        (2, 1, 1, 1.0, 2),
    ]
