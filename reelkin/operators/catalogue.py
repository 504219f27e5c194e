"""Operators for the manually entered movie catalogue: titles, genres, deduplication and upserts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, xxhash64

from reelkin.functions.titles import normalize_movie_name, parse_genres, release_year
from reelkin.operators.graph import find_connected_components
from reelkin.plans.parallel import repartition_for_output
from reelkin.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregates,
)
from reelkin.plans.skew import (
    HotKeys,
    measure_size_in_rows,
    fits_broadcast,
    look_up,
    salted_join,
)

# Long names are hashed once per block of this many characters, not once per character.
_BLOCK_SIZE = 64


def join_titles(
    df: DataFrame, movies: DataFrame, *extra_cols: str, key: str = "item_id"
) -> DataFrame:
    """Left-join ``title`` and ``extra_cols`` from the catalogue; they are null for unlisted movies.

    Titles can be of any length, so the catalogue is measured in bytes. If it is too large to
    broadcast, the join keys of frequently recommended movies are salted.
    """
    titles = movies.select(col("item_id").alias(key), "title", *extra_cols)
    n_rows = measure_size_in_rows(titles, "title", *extra_cols)
    left_df = df if fits_broadcast(titles, n_rows) else materialize(df)
    return look_up(left_df, titles, key, n_rows, "left")


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per input row and ``genre``, dropping movies without genres."""
    return movies.withColumn("genre", explode(parse_genres("genres"))).drop("genres")


def _build_wildcard_patterns(names: DataFrame) -> DataFrame:
    """Hash every single-wildcard variant of each name into ``pattern`` and ``check``.

    The wildcard is either substituted for a character or inserted next to one. Two names from the
    same year share a pattern if and only if their edit distance is at most 1.
    """
    suffix_length = "greatest(width - start - size, 0)"
    outside_block = (
        f"year, width, start, left(name, start), right(name, {suffix_length})"
    )
    return (
        names.selectExpr("name_id", "year", "name", "explode(array(0, 1)) AS inserted")
        .withColumn("width", expr("len(name) + inserted"))
        .withColumn("start", expr(f"explode(sequence(0, width - 1, {_BLOCK_SIZE}))"))
        .withColumn("size", expr(f"least({_BLOCK_SIZE}, width - start)"))
        .selectExpr(
            "name_id",
            "size",
            f"sha(concat_ws(':', {outside_block})) AS rest",
            f"substr(name, start + 1, len(name) - start - {suffix_length}) AS block",
        )
        .selectExpr("*", "explode(sequence(0, size - 1)) AS place")
        .selectExpr(
            "name_id",
            "struct(rest, place, left(block, place), right(block, size - place - 1)) AS parts",
        )
        .selectExpr(
            "name_id", "xxhash64(parts) AS pattern", "xxhash64(1, parts) AS check"
        )
    )


def _find_min_matching_ids(movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return exact matches as ``(item_id, name_id)`` and fuzzy matches as ``(name_id, lowest)``.

    ``name_id`` is the minimum item id with the same year and normalized name. Fuzzy matches have a
    row for each pattern shared with a lower ``name_id``, and ``lowest`` is that pattern's minimum.
    No pairwise self-join is needed. Identical names are deduplicated first, so the names sharing a
    pattern differ in one character and their number is bounded by the alphabet size.
    """
    normalized = (
        movies.withColumns(
            {"year": release_year("title"), "name": normalize_movie_name("title")}
        )
        .filter("year IS NOT NULL AND name != ''")
        .withColumn("name_hash", xxhash64("year", "name"))
    )
    key_cols = ["name_hash", "year", "name"]
    names, totals = materialize_with_aggregates(
        normalized.groupBy(*key_cols).agg(
            F.min("item_id").alias("name_id"), count("*").alias("copies")
        ),
        most_copies=expr("nvl(max(copies), 0)"),
        patterns=expr("nvl(sum(2 * len(name) + 1), 0)"),
    )
    fuzzy_matches = (
        _build_wildcard_patterns(
            repartition_for_output(names, totals["patterns"], "name_id")
        )
        .withColumn(
            "lowest", F.min("name_id").over(Window.partitionBy("pattern", "check"))
        )
        .filter("lowest < name_id")
        .select("name_id", "lowest")
    )
    hot_keys = HotKeys.of(normalized, "name_hash", at_most=totals["most_copies"])
    return (
        salted_join(normalized, names, key_cols, hot_keys).select("item_id", "name_id"),
        fuzzy_matches,
    )


def find_duplicate_movies(movies: DataFrame) -> DataFrame:
    """Return ``(item_id, duplicate_of, edits)``, mapping each duplicate to its lowest matching id.

    Movies match if they have the same year and their names are within edit distance 1, ignoring
    case and spacing.
    """
    exact_matches, fuzzy_matches = _find_min_matching_ids(movies)
    min_ids = fuzzy_matches.groupBy("name_id").agg(F.min("lowest").alias("lowest"))
    min_ids, n_min_ids = materialize_with_count(min_ids)
    return (
        look_up(exact_matches, min_ids, "name_id", n_min_ids, "left")
        .selectExpr(
            "item_id",
            "nvl(lowest, name_id) AS duplicate_of",
            "if(lowest < name_id, 1, 0) AS edits",
        )
        .filter("duplicate_of < item_id")
    )


def resolve_canonical_ids(movies: DataFrame) -> DataFrame:
    """Return ``(item_id, surviving_id)`` for movies that are transitive duplicates of a lower id."""
    exact_matches, fuzzy_matches = _find_min_matching_ids(movies)
    edges = (
        exact_matches.filter("item_id != name_id")
        .union(fuzzy_matches)
        .toDF("node_id", "other_id")
    )
    duplicates = find_connected_components(materialize(edges)).filter(
        "node_id != component_id"
    )
    return duplicates.selectExpr("node_id AS item_id", "component_id AS surviving_id")


def diff_catalogues(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``current`` with ``updates`` upserted, and the ``action`` applied to each movie."""
    old = current.selectExpr("item_id", "struct(title, genres) AS old")
    new = updates.selectExpr("item_id", "struct(title, genres) AS new")
    return old.join(new, "item_id", "full").selectExpr(
        "item_id",
        "nvl(new, old).title AS title",
        "nvl(new, old).genres AS genres",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
            WHEN old <=> new THEN 'unchanged' ELSE 'updated' END AS action""",
    )
