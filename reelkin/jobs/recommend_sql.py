"""DuckDB reference queries for the user-based kNN recommender and its report."""

from reelkin.jobs.shared_sql import (
    ALL_USERS,
    CANDIDATES,
    CELLS,
    CATALOGUE_DELIVERY,
    RATING_LINES,
    REQUESTING_USERS,
    SCORES,
    STORED_CELLS,
)

RECOMMEND_KNN_PEARSON = f"""
WITH {RATING_LINES}, {CATALOGUE_DELIVERY}, rated AS (FROM delivered), {CELLS}, {ALL_USERS}, {CANDIDATES},
{SCORES}
SELECT user_id, neighbor_id, item_id, title, score
FROM picks LEFT JOIN edition USING (item_id) WHERE metric = 'pearson'"""

RECOMMENDATION_REPORT = f"""
WITH {STORED_CELLS}, {REQUESTING_USERS}, {CANDIDATES}, {SCORES}
SELECT user_id, section, item_id, title, genres FROM (
    SELECT user_id, 'seen' AS section, item_id FROM cells JOIN targets USING (user_id)
    UNION ALL SELECT user_id, 'candidate', item_id FROM candidates
    UNION ALL SELECT user_id, 'pick', item_id FROM picks WHERE metric = 'pearson')
LEFT JOIN movies USING (item_id)"""
