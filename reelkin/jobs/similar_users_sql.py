"""DuckDB reference queries for the user similarity jobs."""

from reelkin.jobs.shared_sql import (
    ALL_USERS,
    CANDIDATES,
    REQUESTING_USERS,
    STORED_CELLS,
    USER_DISTANCES,
)

USER_KNN = f"""
WITH {STORED_CELLS}, {ALL_USERS}, {USER_DISTANCES}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY gap, neighbor_id)::INT AS rank,
    neighbor_id, sqrt(gap) AS distance, n_common
FROM gaps QUALIFY rank <= 2"""

NEAREST_NEIGHBOR = f"""
WITH {STORED_CELLS}, {REQUESTING_USERS}, {CANDIDATES}
SELECT user_id, neighbor_id, sqrt(gap) AS distance FROM nearest"""

APPROX_SIMILAR_USERS = f"""
WITH {STORED_CELLS}, {ALL_USERS}, {USER_DISTANCES}
SELECT user_id AS user_a, neighbor_id AS user_b, n_common, n_common / (gap + n_common) AS jaccard
FROM gaps WHERE user_a < user_b AND jaccard >= 0.5"""

PROFILE_DIFF = f"""
WITH {STORED_CELLS}, {REQUESTING_USERS}, {CANDIDATES},
own AS (SELECT user_id, item_id, neighbor_id, 1 AS seen FROM nearest JOIN cells USING (user_id)),
theirs AS (
    SELECT n.user_id, item_id, neighbor_id, 1 AS seen
    FROM nearest n JOIN cells c ON c.user_id = neighbor_id)
SELECT user_id, item_id, neighbor_id, coalesce(theirs.seen, 0) - coalesce(own.seen, 0) AS diff
FROM own FULL JOIN theirs USING (user_id, item_id, neighbor_id)"""

NEIGHBOR_COMPONENTS = f"""
WITH RECURSIVE {STORED_CELLS},
choices AS MATERIALIZED ({USER_KNN}),
links AS (SELECT user_id, neighbor_id FROM choices UNION SELECT neighbor_id, user_id FROM choices),
lowest(user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM cells
    UNION ALL
    SELECT neighbor_id, min(lowest.component_id)
    FROM lowest JOIN links USING (user_id)
    JOIN recurring.lowest known ON known.user_id = neighbor_id
    WHERE lowest.component_id < known.component_id GROUP BY neighbor_id)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
    (SELECT count(*) FROM choices WHERE neighbor_id = lowest.user_id) AS times_chosen
FROM lowest"""
