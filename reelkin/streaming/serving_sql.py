"""DuckDB reference query for the responses to all recommendation requests."""

from reelkin.jobs.shared_sql import CANDIDATES, POPULAR_UNSEEN, SCORES, STORED_CELLS

STREAM_SERVE_REQUESTS = f"""
WITH {STORED_CELLS}, targets AS (SELECT DISTINCT user_id FROM rec_requests), {CANDIDATES},
{SCORES}, {POPULAR_UNSEEN},
answers AS (
    SELECT request_id, r.user_id, coalesce(p.item_id, f.item_id) AS item_id, CASE
        WHEN p.item_id NOT NULL THEN 'personal' WHEN f.item_id NOT NULL THEN 'popular'
        ELSE 'none' END AS source
    FROM (SELECT DISTINCT * FROM rec_requests) r
    LEFT JOIN (FROM picks WHERE metric = 'pearson') p ON p.user_id = r.user_id
    LEFT JOIN (FROM popular WHERE rank = 1) f ON f.user_id IS NOT DISTINCT FROM r.user_id)
SELECT request_id, user_id, item_id, title, source FROM answers LEFT JOIN movies USING (item_id)"""
