"""Column expressions that parse the name, release year and genres of a catalogue entry."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    trim,
)

_YEAR_SUFFIX_PATTERN = r"\(([0-9]{4})\)\z"


def release_year(title: Column | str) -> Column:
    """Extract the year from a title's trailing ``(YYYY)``, or return null if there is none."""
    return regexp_extract(trim(title), _YEAR_SUFFIX_PATTERN, 1).try_cast("int")


def extract_movie_name(title: Column | str) -> Column:
    """Strip the release year and surrounding spaces from a title."""
    return trim(regexp_replace(trim(title), _YEAR_SUFFIX_PATTERN, ""))


def normalize_movie_name(title: Column | str) -> Column:
    """Extract the movie name, lowercase it and collapse repeated spaces."""
    return regexp_replace(lower(extract_movie_name(title)), " +", " ")


def parse_genres(genres: Column | str) -> Column:
    """Split a ``|``-delimited string into distinct, trimmed, non-empty genres.

    Null input returns an empty array.
    """
    tokens = split(coalesce(genres, lit("")), r"\|")
    return array_distinct(
        array_remove(transform(tokens, lambda token: trim(token)), "")
    )
