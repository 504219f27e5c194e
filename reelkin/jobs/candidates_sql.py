"""DuckDB reference queries for the candidate generation and scoring jobs."""

from reelkin.jobs.shared_sql import (
    ALL_USERS,
    CANDIDATES,
    REQUESTING_USERS,
    SCORES,
    STORED_CELLS,
)

_TARGET_SCORING_CTES = f"{STORED_CELLS}, {REQUESTING_USERS}, {CANDIDATES}, {SCORES}"

CANDIDATE_ITEMS = f"WITH {_TARGET_SCORING_CTES} SELECT * FROM candidates"

RECOMMENDATION_STATUS = f"""
WITH {_TARGET_SCORING_CTES}
SELECT user_id, neighbor_id, coalesce(size, 0) AS n_seen,
    (SELECT count(*) FROM candidates c WHERE c.user_id = targets.user_id) AS n_candidates, CASE
    WHEN n_seen = 0 THEN 'no_ratings'
    WHEN neighbor_id IS NULL THEN 'no_peer'
    WHEN user_id NOT IN (SELECT user_id FROM candidates) THEN 'no_candidates'
    ELSE 'ok' END AS status
FROM targets LEFT JOIN sizes USING (user_id) LEFT JOIN nearest USING (user_id)"""

CANDIDATE_SEEN_PAIRS = f"""
WITH {_TARGET_SCORING_CTES}
SELECT user_id, item_a AS item_id, item_b AS seen_item_id, n_common, round(corr, 9) AS corr
FROM compared"""

SCORE_MEAN_RATING = f"""
WITH {_TARGET_SCORING_CTES}
SELECT user_id, item_id, neighbor_id, score, rank FROM scores WHERE metric = 'mean'"""

SCORE_SIMILARITY_SUM = f"""
WITH {_TARGET_SCORING_CTES}
SELECT user_id, metric, item_id, score, rank FROM scores
WHERE metric IN ('euclidean', 'cosine', 'pearson_filled')"""

SCORE_PEARSON_SUM = f"""
WITH {STORED_CELLS}, {ALL_USERS}, {CANDIDATES}, {SCORES}
SELECT user_id, item_id, score, n_terms, rank FROM scores WHERE metric = 'pearson'"""

BEST_CANDIDATE = f"""
WITH {_TARGET_SCORING_CTES} SELECT user_id, item_id, score FROM picks WHERE metric = 'pearson'"""
