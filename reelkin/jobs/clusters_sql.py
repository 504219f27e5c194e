"""DuckDB reference queries for the cluster membership and peer jobs."""

from reelkin.jobs.shared_sql import REQUESTING_USERS, USABLE_RATINGS

_MEMBER_CTES = f"""{USABLE_RATINGS}, {REQUESTING_USERS},
members AS (
    SELECT user_id, occupation AS cluster_id, nullif(trim(zip_code, ' '), '') AS zip_code
    FROM user_profiles SEMI JOIN rated USING (user_id))"""

USER_CLUSTER = f"""
WITH {_MEMBER_CTES}
SELECT user_id, cluster_id FROM members JOIN targets USING (user_id) WHERE cluster_id NOT NULL"""

PEER_COUNTS = f"""
WITH {_MEMBER_CTES}
SELECT user_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) - 1 AS n_peers
FROM members WHERE cluster_id NOT NULL"""

CLUSTER_PEERS = f"""
WITH {_MEMBER_CTES}
SELECT a.user_id, b.user_id AS peer_id, zip_code
FROM members a JOIN targets USING (user_id) JOIN members b USING (zip_code)
WHERE a.user_id <> b.user_id"""
