"""Tests for jobs with only text files as input. The malformed lines are intentional."""

import pytest
from pyspark.errors import AnalysisException

from reelkin.jobs import ingest, matrix
from reelkin.sources.dataset import Dataset
from reelkin.sources.output import Output
from tests.datasets import WORKED_EXAMPLE, as_line, make_ratings
from tests.support import configured, rows, write_rows


@pytest.fixture
def folder(tmp_path):
    lines = [*map(as_line, make_ratings(WORKED_EXAMPLE)), "1::ten::3::0"]
    (tmp_path / "ratings.dat").write_text("\n".join(lines))
    (tmp_path / "movies.dat").write_text(
        '40::"Léa (1994)::Drama\nshort\n', encoding="latin-1"
    )
    return tmp_path


def test_job_without_quarantine_fails_on_malformed_line(spark, folder):
    with pytest.raises(ValueError, match="1 lines are bad.*ratings.dat.*1::ten::3::0"):
        matrix.distinct_counts(spark, folder)


def test_loads_quarantine_and_count_malformed_lines_unless_strict(spark, folder):
    ratings_df = ingest.load_ratings(spark, folder, folder / "ratings").filter(
        "status = 'ok'"
    )
    movies_df = ingest.load_movies(spark, folder, folder / "movies")
    assert rows(ratings_df.drop("line_id", "status")) == sorted(
        make_ratings(WORKED_EXAMPLE)
    )
    assert rows(movies_df) == [(40, '"Léa (1994)', "Drama", 1)]
    for output in Output(spark, folder / "ratings"), Output(spark, folder / "movies"):
        assert output.notes["n_rejected"] == output.read("quarantine").count() == 1
    with configured(spark, {"spark.reelkin.text.strict": True}), pytest.raises(
        ValueError
    ):
        ingest.load_movies(spark, folder)


def test_missing_ratings_do_not_fall_back_to_raw_rating_lines(spark, tmp_path):
    write_rows(
        tmp_path / "rating_lines.parquet", "rating_lines", [(1, "a", "1::2::3::4")]
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Dataset(spark, tmp_path).ratings()
