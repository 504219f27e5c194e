"""DuckDB reference queries for the ingestion jobs."""

from reelkin.jobs.shared_sql import CATALOGUE_DELIVERY, RATING_LINES

TYPED_RATING_LINES = f"""
WITH {RATING_LINES}
SELECT line_id, user_id, item_id, rating, ts, if(status = 'off_scale', 'ok', status) AS status
FROM checked"""

LOAD_RATINGS = f"""
WITH {RATING_LINES}
SELECT line_id, status, user_id, item_id, rating, ts FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM checked WHERE status <> 'ok'"""

LOAD_MOVIES = f"WITH {CATALOGUE_DELIVERY} SELECT * FROM edition"

LOAD_USERS = """
WITH fields AS (
    SELECT line_id, [trim(x, ' ') FOR x IN string_split(line, '::')] AS f FROM user_lines),
coded AS (
    SELECT f[1]::BIGINT AS user_id, upper(f[2]) AS gender, nullif(f[5], '') AS zip_code,
        if(regexp_full_match(f[3], '[0-9]{1,2}'), try_cast(f[3] AS INT), NULL) AS age_code,
        if(regexp_full_match(f[4], '[0-9]{1,2}'), try_cast(f[4] AS INT), NULL) AS occupation
    FROM fields WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1),
bands(age, age_band) AS (VALUES
    (1, 'Under 18'), (18, '18-24'), (25, '25-34'), (35, '35-44'), (45, '45-49'), (50, '50-55'),
    (56, '56+'))
SELECT user_id, if(gender IN ('M', 'F'), gender, NULL) AS gender, age, age_band,
    if(occupation <= 20, occupation, NULL) AS occupation, zip_code
FROM coded LEFT JOIN bands ON age = age_code"""

CHECK_RATING_FILES = f"""
WITH {RATING_LINES},
placed AS (
    SELECT file_name, status IN ('short', 'bad_number') AS bad,
        row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place
    FROM checked)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (bad) AS n_bad,
    min(place) FILTER (bad) AS first_bad_line, NOT bool_or(bad) AS accepted
FROM placed GROUP BY file_name"""
