"""DuckDB reference queries for the matrix jobs."""

from reelkin.jobs.shared_sql import REQUESTING_USERS, STORED_CELLS, USABLE_RATINGS

PROJECT_RATINGS = f"WITH {USABLE_RATINGS} SELECT user_id, item_id, rating FROM rated"

RATING_CELLS = f"WITH {STORED_CELLS} SELECT user_id, item_id, rating, n FROM cells"

DISTINCT_COUNTS = f"""
WITH {USABLE_RATINGS}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items FROM rated"""

ID_POSITIONS = f"""
WITH {USABLE_RATINGS}
SELECT axis, id, row_number() OVER (PARTITION BY axis ORDER BY id) - 1 AS position
FROM (SELECT 'user' AS axis, user_id AS id FROM rated UNION SELECT 'item', item_id FROM rated)"""

SEEN_ITEMS = f"""
WITH {STORED_CELLS}, {REQUESTING_USERS}
SELECT user_id, item_id FROM cells JOIN targets USING (user_id)"""

SEEN_TITLES = f"""
SELECT user_id, item_id, title, genres FROM ({SEEN_ITEMS}) LEFT JOIN movies USING (item_id)"""

ITEM_RATING_SLICE = f"""
WITH {STORED_CELLS}
SELECT item_id, user_id, rating FROM cells SEMI JOIN featured_movies USING (item_id)"""

DENSE_CORE = f"""
WITH RECURSIVE {STORED_CELLS},
peeled AS (
    SELECT user_id, item_id, rating, false AS settled FROM cells
    UNION ALL
    SELECT user_id, item_id, rating, bool_and(stays) OVER () FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id) >= 20
            AND count(*) OVER (PARTITION BY item_id) >= 10 AS stays
        FROM peeled WHERE NOT settled)
    QUALIFY stays)
SELECT user_id, item_id, rating FROM peeled WHERE settled"""
