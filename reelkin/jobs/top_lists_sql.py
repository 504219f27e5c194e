"""DuckDB reference queries for the top-N recommendation jobs."""

from reelkin.jobs.shared_sql import (
    ALL_USERS,
    POPULAR_UNSEEN,
    REQUESTING_USERS,
    SIMILAR_ITEMS,
    STORED_CELLS,
    USER_DISTANCES,
)

_RANK_EXPR = (
    "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank"
)

RECOMMEND_ITEM_BASED = f"""
WITH {STORED_CELLS}, {SIMILAR_ITEMS},
votes AS (
    SELECT user_id, item_b AS item_id, round(sum(cosine), 6) AS score
    FROM cells JOIN similar_items ON item_a = cells.item_id GROUP BY ALL)
SELECT user_id, {_RANK_EXPR}, item_id, score
FROM votes ANTI JOIN cells USING (user_id, item_id) QUALIFY rank <= 10"""

RECOMMEND_NEIGHBOR_VOTES = f"""
WITH {STORED_CELLS}, {REQUESTING_USERS}, {USER_DISTANCES},
voters AS (
    SELECT user_id, neighbor_id, n_common / (gap + n_common) AS similarity
    FROM gaps WHERE n_common > 0
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbor_id) <= 20),
votes AS (
    SELECT v.user_id, item_id, count(*) AS n_votes, round(sum(similarity * rating), 6) AS score
    FROM voters v JOIN cells c ON c.user_id = neighbor_id GROUP BY ALL)
SELECT user_id, {_RANK_EXPR}, item_id, n_votes, score
FROM votes ANTI JOIN cells USING (user_id, item_id) QUALIFY rank <= 10"""

RECOMMEND_POPULAR_UNSEEN = f"""
WITH {STORED_CELLS}, {ALL_USERS}, {POPULAR_UNSEEN}
SELECT user_id, rank, item_id, title, n_users FROM popular LEFT JOIN movies USING (item_id)"""

RECOMMEND_COLD_START = f"""
WITH {STORED_CELLS},
cold AS (FROM user_profiles ANTI JOIN cells USING (user_id)),
from_segment AS (
    SELECT cold.user_id, item_id, score, 'segment' AS source
    FROM cold JOIN (
        SELECT age, gender, item_id, round(avg(rating), 6) AS score
        FROM cells JOIN user_profiles USING (user_id) WHERE gender IN ('M', 'F')
        GROUP BY ALL HAVING count(*) >= 5) USING (age, gender)),
from_everyone AS (
    SELECT user_id, item_id, score, 'overall' AS source
    FROM (FROM cold ANTI JOIN from_segment USING (user_id)), (
        SELECT item_id, round(avg(rating), 6) AS score FROM cells
        GROUP BY ALL HAVING count(*) >= 5))
SELECT user_id, {_RANK_EXPR}, item_id, score, source
FROM (FROM from_segment UNION ALL FROM from_everyone) QUALIFY rank <= 5"""
