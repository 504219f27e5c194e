"""DuckDB reference queries for the final output of the rating and matrix streams."""

from reelkin.jobs.shared_sql import CO_RATED, RATING_LINES, STORED_CELLS, USABLE_RATINGS

STREAM_LOAD_RATINGS = f"WITH {RATING_LINES} SELECT DISTINCT * FROM delivered"

STREAM_RATING_CELLS = f"""
WITH {USABLE_RATINGS}
SELECT user_id, item_id, count(*) AS n, avg(rating) AS rating, max(ts) AS last_ts,
    first(rating ORDER BY ts DESC NULLS LAST, rating DESC) AS last_rating
FROM rated GROUP BY ALL"""

STREAM_ITEM_MEANS = f"""
WITH {USABLE_RATINGS}
SELECT item_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM rated LEFT JOIN movies USING (item_id) GROUP BY ALL"""

STREAM_PAIR_PEARSON = f"""
WITH {STORED_CELLS}, {CO_RATED}
SELECT item_a, item_b, n_common, round(corr, 9) AS corr
FROM co_rated SEMI JOIN movie_pairs USING (item_a, item_b)"""
