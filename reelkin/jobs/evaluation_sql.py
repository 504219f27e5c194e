"""DuckDB reference queries for the evaluation jobs."""

from reelkin.jobs.shared_sql import (
    ALL_USERS,
    CANDIDATES,
    CO_RATED,
    HELD_OUT_CELLS,
    POPULAR_UNSEEN,
    SCORES,
    STORED_CELLS,
)

_TEST_USER_CTES = f"{HELD_OUT_CELLS}, targets AS (SELECT user_id FROM tested)"

HOLDOUT_SPLIT = (
    f"WITH {HELD_OUT_CELLS} SELECT user_id, item_id, rating, first_ts, split FROM split"
)

EVALUATE_KNN_PEARSON = f"""
WITH {_TEST_USER_CTES}, {CANDIDATES}, {SCORES},
reach AS (
    SELECT user_id, n_test, count(item_id) AS n_candidates, count(rating) AS n_reachable
    FROM tested LEFT JOIN candidates USING (user_id) LEFT JOIN test USING (user_id, item_id)
    GROUP BY ALL)
SELECT reach.*, item_id, rating IS NOT NULL AS hit, rating AS test_rating
FROM reach LEFT JOIN (FROM picks WHERE metric = 'pearson') USING (user_id)
LEFT JOIN test USING (user_id, item_id)"""

COMPARE_SCORERS = f"""
WITH {_TEST_USER_CTES}, {CANDIDATES}, {SCORES},
scorers AS (
    SELECT unnest(['mean', 'pearson', 'euclidean', 'cosine', 'pearson_filled']) AS scorer,
        (SELECT count(*) FROM tested) AS n_users)
SELECT scorer, n_users, count(item_id) AS n_picks, count(rating) AS n_hits,
    count(DISTINCT item_id) AS n_movies, n_hits / nullif(n_users, 0) AS hit_rate
FROM scorers LEFT JOIN picks ON metric = scorer LEFT JOIN test USING (user_id, item_id)
GROUP BY scorer, n_users"""

EVALUATE_POPULAR_RANKING = f"""
WITH {_TEST_USER_CTES}, {POPULAR_UNSEEN}
SELECT user_id, n_test, count(rank) AS n_hits, n_hits / 10 AS precision_at_10,
    n_hits / n_test AS recall_at_10,
    coalesce(sum(1 / log2(rank + 1)), 0)
        / list_sum([1 / log2(r + 2) FOR r IN range(least(n_test, 10))]) AS ndcg_at_10
FROM tested LEFT JOIN (FROM popular JOIN test USING (user_id, item_id)) USING (user_id)
GROUP BY user_id, n_test"""

EVALUATE_MEAN_PREDICTORS = f"""
WITH {HELD_OUT_CELLS},
guesses AS (
    SELECT rating, (SELECT avg(rating) FROM cells) AS overall,
        unnest(['global', 'item', 'user']) AS predictor,
        unnest([
            (SELECT avg(rating) FROM cells),
            (SELECT avg(rating) FROM cells WHERE item_id = test.item_id),
            (SELECT avg(rating) FROM cells WHERE user_id = test.user_id)]) AS guess
    FROM test)
SELECT predictor, count(rating) AS n_test, count(rating) - count(guess) AS n_fallback,
    sqrt(avg((coalesce(guess, overall) - rating) ^ 2)) AS rmse,
    avg(abs(coalesce(guess, overall) - rating)) AS mae
FROM (SELECT unnest(['global', 'item', 'user']) AS predictor) LEFT JOIN guesses USING (predictor)
GROUP BY predictor"""

PREDICT_RATINGS_ITEM_PEARSON = f"""
WITH {HELD_OUT_CELLS}, {CO_RATED},
supported AS (
    SELECT user_id, test.item_id, count(*) AS n_support,
        sum(round(corr, 9) * (own.rating - cell_mean)) / sum(round(corr, 9)) AS shift
    FROM test JOIN cells own USING (user_id) JOIN items ON items.item_id = own.item_id
    JOIN co_rated ON item_a = test.item_id AND item_b = own.item_id
    WHERE n_common >= 5 AND round(corr, 9) > 0 GROUP BY ALL)
SELECT user_id, item_id, rating, coalesce(n_support, 0) AS n_support, least(5, greatest(1,
    coalesce(cell_mean, (SELECT avg(rating) FROM cells)) + coalesce(shift, 0))) AS prediction
FROM test LEFT JOIN supported USING (user_id, item_id) LEFT JOIN items USING (item_id)"""

RECOMMENDATION_EXPOSURE = f"""
WITH {STORED_CELLS}, {ALL_USERS}, {CANDIDATES}, {SCORES},
counts AS (
    SELECT item_id, coalesce(any_value(n_users), 0) AS n_users, count(user_id) AS n_picks
    FROM movies FULL JOIN items USING (item_id)
    LEFT JOIN (FROM picks WHERE metric = 'pearson') USING (item_id) GROUP BY item_id)
SELECT *, row_number() OVER most_picked AS rank,
    sum(n_picks) OVER most_picked / nullif(sum(n_picks) OVER (), 0) AS cumulative_share
FROM counts WINDOW most_picked AS (ORDER BY n_picks DESC, item_id)"""
