"""DuckDB reference queries for the final output of the user activity streams."""

from reelkin.jobs.shared_sql import TIMESTAMPED_RATINGS

STREAM_TRENDING_MOVIES = f"""
WITH {TIMESTAMPED_RATINGS},
weekly AS (
    SELECT date_trunc('week', moment)::DATE AS week_start, item_id,
        count(DISTINCT user_id) AS n_users
    FROM timed GROUP BY ALL)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY n_users DESC, item_id)::INT AS rank,
    item_id, n_users
FROM weekly QUALIFY rank <= 10"""

STREAM_USER_ELIGIBILITY = f"""
WITH {TIMESTAMPED_RATINGS}
SELECT user_id, count(*) AS n_movies, list(ts ORDER BY ts)[20] AS eligible_ts
FROM (SELECT user_id, item_id, min(ts) AS ts FROM timed GROUP BY ALL) GROUP BY user_id"""

STREAM_RATING_SESSIONS = f"""
WITH {TIMESTAMPED_RATINGS},
paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800 AS after_pause
    FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
    FROM paused)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_ratings,
    count(DISTINCT item_id) AS n_movies
FROM numbered GROUP BY user_id, sitting"""
