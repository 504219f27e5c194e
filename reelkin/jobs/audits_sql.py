"""DuckDB reference queries for the data quality checks."""

from reelkin.jobs.shared_sql import PARSED_CATALOGUE, USABLE_RATINGS
from reelkin.sources.schemas import GENRES

MATRIX_SHAPE_CHECK = f"""
WITH {USABLE_RATINGS},
checks AS (
    SELECT unnest(['users', 'movies', 'ratings']) AS check_name,
        unnest((SELECT [count(DISTINCT user_id), count(DISTINCT item_id), count(*)] FROM ratings))
            AS expected,
        unnest((SELECT [count(DISTINCT user_id), count(DISTINCT item_id), count(*)] FROM rated))
            AS actual)
SELECT *, expected = actual AS ok FROM checks"""

AUDIT_RATINGS = """
WITH counts AS (
    SELECT count(*) AS n_total,
        count(*) FILTER (user_id IS NULL OR item_id IS NULL) AS missing_id,
        count(*) FILTER (rating IS NULL OR isnan(rating)) AS missing_rating,
        count(*) FILTER (NOT isnan(rating) AND rating NOT BETWEEN 1 AND 5) AS off_scale,
        count(*) FILTER (rating BETWEEN 1 AND 5 AND rating <> floor(rating)) AS not_whole,
        count(*) FILTER (ts IS NULL OR ts NOT BETWEEN 1 AND 2147483647) AS bad_ts,
        count(item_id) FILTER (item_id NOT IN (SELECT item_id FROM movies)) AS unknown_movie,
        count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_profiles)) AS unknown_user,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS exact_copy,
        n_total - missing_id - count(DISTINCT (user_id, item_id))
            FILTER (user_id NOT NULL AND item_id NOT NULL) AS rated_again
    FROM ratings)
SELECT rule, n_rows, n_total
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_total)) INTO NAME rule VALUE n_rows)"""

AUDIT_CATALOGUE = f"""
WITH {USABLE_RATINGS}, {PARSED_CATALOGUE},
problems AS (
    SELECT item_id, 'no_title' AS problem FROM named WHERE coalesce(trimmed, '') = ''
    UNION SELECT item_id, 'no_year' FROM named WHERE trimmed <> '' AND release_year IS NULL
    UNION SELECT item_id, 'no_genre' FROM movies ANTI JOIN genres USING (item_id)
    UNION SELECT item_id, 'never_rated' FROM movies ANTI JOIN rated USING (item_id)
    UNION SELECT item_id, 'not_listed' FROM rated ANTI JOIN movies USING (item_id)
    UNION SELECT item_id, 'unknown_genre' FROM genres
        WHERE genre NOT IN string_split($${"|".join(GENRES)}$$, '|'))
SELECT *, (SELECT count(*) FROM rated WHERE item_id = problems.item_id) AS n_ratings
FROM problems"""

# The matches CTE pairs each movie with every lower-id movie from the same year whose name is
# within an edit distance of 1.
MATCHING_MOVIES = f"""{PARSED_CATALOGUE},
names AS (
    SELECT item_id, release_year, regexp_replace(lower(name), ' +', ' ', 'g') AS name
    FROM named WHERE name <> ''),
matches AS (
    SELECT a.item_id, b.item_id AS other_id, a.name <> b.name AS edited
    FROM names a JOIN names b ON a.release_year = b.release_year AND b.item_id < a.item_id
    WHERE abs(len(a.name) - len(b.name)) <= 1 AND list_bool_or([
        a.name[:i] = b.name[:i] AND (a.name[i + 2:] IN (b.name[i + 2:], b.name[i + 1:])
            OR a.name[i + 1:] = b.name[i + 2:])
        FOR i IN range(len(a.name) + 1)]))"""

DUPLICATE_MOVIES = f"""
WITH {MATCHING_MOVIES}
SELECT item_id, min(other_id) AS duplicate_of, arg_min(edited, other_id)::INT AS edits
FROM matches GROUP BY item_id"""
