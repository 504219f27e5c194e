"""DuckDB reference queries for the movie similarity jobs."""

from reelkin.jobs.shared_sql import (
    CO_RATED,
    COMPARED_PAIRS,
    SIMILAR_ITEMS,
    STORED_CELLS,
)

_REQUESTED_PAIR_CTES = (
    f"{STORED_CELLS}, pairs AS (SELECT DISTINCT * FROM movie_pairs), {COMPARED_PAIRS}"
)

ITEM_PEARSON = f"""
WITH {STORED_CELLS}, {CO_RATED}
SELECT item_a, item_b, n_common, round(corr, 9) AS corr
FROM co_rated WHERE item_a < item_b AND n_common >= 2"""

ITEM_PEARSON_FILLED = f"""
WITH {_REQUESTED_PAIR_CTES} SELECT item_a, item_b, round(pearson_filled, 9) AS corr FROM compared"""

ITEM_COSINE = (
    f"WITH {_REQUESTED_PAIR_CTES} SELECT item_a, item_b, n_common, cosine FROM compared"
)

ITEM_EUCLIDEAN = f"""
WITH {_REQUESTED_PAIR_CTES}
SELECT item_a, item_b, n_common, round(euclidean, 9) AS distance_zero,
    round(sqrt(sq_difference), 9) AS distance_common
FROM compared"""

SIMILAR_MOVIES = f"""
WITH {STORED_CELLS}, {SIMILAR_ITEMS}
SELECT item_a AS item_id, rank, item_b AS similar_item_id, title, n_common,
    round(cosine, 6) AS cosine
FROM similar_items LEFT JOIN movies ON movies.item_id = item_b"""
