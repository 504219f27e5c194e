"""DuckDB reference queries for the report jobs."""

from reelkin.jobs.shared_sql import (
    PARSED_CATALOGUE,
    CO_RATED,
    STORED_CELLS,
    TIMESTAMPED_RATINGS,
    USABLE_RATINGS,
)

ITEM_MEAN_RATING = f"""
WITH {STORED_CELLS}, {CO_RATED}
SELECT item_id, title, n_ratings, mean_rating, n_users, cell_mean
FROM items LEFT JOIN movies USING (item_id)"""

ITEM_CELL_MEAN = f"""
WITH {STORED_CELLS} SELECT item_id, avg(rating) AS mean_rating FROM cells GROUP BY item_id"""

ITEM_MONTHLY_TREND = f"""
WITH {TIMESTAMPED_RATINGS}
SELECT item_id, date_trunc('month', moment)::DATE AS month, count(*) AS n_ratings,
    count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
    sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS running_mean
FROM timed GROUP BY item_id, month WINDOW so_far AS (PARTITION BY item_id ORDER BY month)"""

MOVIE_GENRES = f"""
WITH {PARSED_CATALOGUE}
SELECT item_id, coalesce(genre, '(none)') AS genre, name, release_year
FROM named LEFT JOIN genres USING (item_id)"""

TOP_MOVIES_BY_GENRE = f"""
WITH {STORED_CELLS}, {CO_RATED}, {PARSED_CATALOGUE}
SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY round(cell_mean, 6) DESC, item_id)::INT AS rank,
    item_id, title, n_users, round(cell_mean, 6) AS mean_rating
FROM items JOIN movies USING (item_id) JOIN genres USING (item_id)
WHERE n_users >= 20 QUALIFY rank <= 10"""

DEMOGRAPHIC_GENRE_RATINGS = f"""
WITH {STORED_CELLS}, {PARSED_CATALOGUE},
described AS (
    SELECT user_id, genre, rating, unnest(['all', 'gender', 'age', 'occupation']) AS attribute,
        unnest(['all', gender, age::VARCHAR, occupation::VARCHAR]) AS entry
    FROM cells JOIN genres USING (item_id) LEFT JOIN user_profiles USING (user_id))
SELECT genre, attribute, coalesce(entry, 'unknown') AS value, count(DISTINCT user_id) AS n_users,
    count(*) AS n_cells, avg(rating) AS mean_rating
FROM described GROUP BY ALL"""

USER_ACTIVITY = f"""
WITH {USABLE_RATINGS}
SELECT user_id, count(rating) AS n_ratings, count(DISTINCT item_id) AS n_movies,
    avg(rating) AS mean_rating, min(ts) FILTER (ts BETWEEN 1 AND 2147483647) AS first_ts,
    max(ts) FILTER (ts BETWEEN 1 AND 2147483647) AS last_ts,
    count(user_profiles.user_id) > 0 AS has_profile, n_movies >= 20 AS enough
FROM rated FULL JOIN user_profiles USING (user_id) GROUP BY user_id"""
