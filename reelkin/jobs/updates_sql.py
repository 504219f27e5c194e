"""DuckDB reference queries for the first run of each update job."""

from reelkin.jobs.audits_sql import MATCHING_MOVIES
from reelkin.jobs.shared_sql import (
    CANDIDATES,
    CELLS,
    CATALOGUE_DELIVERY,
    NEW_RATINGS,
    REQUESTING_USERS,
    SCORES,
    USABLE_RATINGS,
)

MERGE_RATING_DELIVERY = f"""
WITH {NEW_RATINGS}
SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged' END AS action
FROM (SELECT *, false AS is_new FROM rated UNION ALL SELECT *, true FROM added)
GROUP BY user_id, item_id"""

UPSERT_CATALOGUE = f"""
WITH {CATALOGUE_DELIVERY}
SELECT e.item_id, e.title, e.genres, CASE
    WHEN m.item_id IS NULL THEN 'inserted'
    WHEN m.title = e.title AND m.genres = e.genres THEN 'unchanged'
    ELSE 'updated' END AS action
FROM edition e LEFT JOIN movies m ON m.item_id = e.item_id
UNION ALL
SELECT *, 'kept' FROM movies ANTI JOIN edition USING (item_id)"""

_PEARSON_PICKS = (
    f"{CELLS}, {CANDIDATES}, {SCORES} SELECT * FROM picks WHERE metric = 'pearson'"
)

REFRESH_RECOMMENDATIONS = f"""
WITH {NEW_RATINGS}, {REQUESTING_USERS},
merged AS (FROM rated UNION ALL FROM added),
old_picks AS (WITH {_PEARSON_PICKS}),
new_picks AS (WITH rated AS (FROM merged), {_PEARSON_PICKS})
SELECT user_id, o.item_id AS old_item_id, n.item_id AS new_item_id, n.score, CASE
    WHEN o.item_id IS NULL THEN 'inserted'
    WHEN n.item_id IS NULL THEN 'deleted'
    WHEN o.item_id = n.item_id THEN 'unchanged'
    ELSE 'updated' END AS action
FROM old_picks o FULL JOIN new_picks n USING (user_id)"""

MERGE_DUPLICATE_MOVIES = f"""
WITH RECURSIVE {MATCHING_MOVIES}, {USABLE_RATINGS},
links AS (SELECT item_id, other_id FROM matches UNION SELECT other_id, item_id FROM matches),
reached AS (
    SELECT DISTINCT item_id, item_id AS other_id FROM rated
    UNION
    SELECT reached.item_id, links.other_id
    FROM reached JOIN links ON links.item_id = reached.other_id),
surviving AS (SELECT item_id, min(other_id) AS new_id FROM reached GROUP BY item_id)
SELECT user_id, new_id AS item_id, any_value(title) AS title, avg(rating) AS rating,
    count(*) AS n, count(DISTINCT rated.item_id) AS n_ids
FROM rated JOIN surviving USING (item_id) LEFT JOIN movies ON movies.item_id = new_id
GROUP BY user_id, new_id"""
