"""DuckDB reference queries for the export jobs."""

from reelkin.jobs.shared_sql import ALL_USERS, STORED_CELLS


def _build_slot_columns_sql(agg_template: str) -> str:
    """Build eight column expressions, each filtering ``agg_template`` to one slot's movie."""
    slot_filter = (
        "FILTER (item_id IN (SELECT item_id FROM featured_movies WHERE slot = {}))"
    )
    return ", ".join(
        f"{agg_template.format(slot_filter.format(slot))} AS slot_{slot}"
        for slot in range(1, 9)
    )


RATING_PIVOT = f"""
WITH {STORED_CELLS} SELECT user_id, {_build_slot_columns_sql("max(rating) {}")} FROM cells GROUP BY user_id"""

RATING_PIVOT_FILLED = f"""
WITH {STORED_CELLS}
SELECT user_id, {_build_slot_columns_sql("coalesce(max(rating) {}, 0)")} FROM cells GROUP BY user_id"""

INTERACTION_CROSSTAB = f"""
WITH {STORED_CELLS}
SELECT user_id, {_build_slot_columns_sql("coalesce(max(n) {}, 0)")}, sum(n)::BIGINT AS n_total
FROM cells GROUP BY user_id"""

SEEN_MATRIX = f"""
WITH {STORED_CELLS}, {ALL_USERS}
SELECT user_id, item_id, (rating IS NOT NULL)::INT AS seen
FROM (SELECT DISTINCT user_id, item_id FROM targets, featured_movies)
LEFT JOIN cells USING (user_id, item_id)"""

USER_VECTORS = f"""
WITH {STORED_CELLS}
SELECT user_id, dense_rank() OVER (ORDER BY item_id) - 1 AS position, n::DOUBLE AS value,
    count(DISTINCT item_id) OVER () AS size
FROM cells"""
