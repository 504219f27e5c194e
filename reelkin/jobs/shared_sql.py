"""DuckDB common table expressions (CTEs) shared by the queries of several jobs.

Each fragment is a comma-separated list of CTEs. Later fragments reference CTEs defined earlier.
"""

# rated: stored ratings with non-null keys and a rating between 1 and 5.
USABLE_RATINGS = """
rated AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5)"""

# timed: valid ratings whose timestamp is within a plausible range.
TIMESTAMPED_RATINGS = f"""{USABLE_RATINGS},
timed AS (SELECT *, make_timestamp(ts * 1000000) AS moment FROM (
    SELECT * FROM rated WHERE ts BETWEEN 1 AND 2147483647))"""

# typed, checked, delivered: parsed rating lines, their validation status, and the valid rows.
RATING_LINES = """
typed AS (
    SELECT line_id, file_name, len(f) < 4 AS short,
        if(regexp_full_match(f[1], '[0-9]{1,18}'), try_cast(f[1] AS BIGINT), NULL) AS user_id,
        if(regexp_full_match(f[2], '[0-9]{1,18}'), try_cast(f[2] AS BIGINT), NULL) AS item_id,
        if(regexp_full_match(f[3], '[0-9]+([.][0-9]+)?'), try_cast(f[3] AS DOUBLE), NULL) AS rating,
        if(regexp_full_match(f[4], '[0-9]{1,18}'), try_cast(f[4] AS BIGINT), NULL) AS ts
    FROM (SELECT *, [trim(x, ' ') FOR x IN string_split(line, '::')] AS f FROM rating_lines)),
checked AS (
    SELECT *, CASE
        WHEN short THEN 'short'
        WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'bad_number'
        WHEN rating NOT BETWEEN 1 AND 5 THEN 'off_scale'
        ELSE 'ok' END AS status
    FROM typed),
delivered AS (SELECT user_id, item_id, rating, ts FROM checked WHERE status = 'ok')"""

# added: incoming ratings that are not already stored.
NEW_RATINGS = f"""{USABLE_RATINGS}, {RATING_LINES},
added AS (SELECT * FROM delivered EXCEPT SELECT user_id, item_id, rating, ts FROM rated)"""

# edition: the incoming catalogue, decoded from Latin-1 (each byte is its character's code point).
CATALOGUE_DELIVERY = """
movie_fields AS (
    SELECT line_id, string_split(array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(line), '..')], ''), '::') AS f
    FROM movie_lines),
edition AS (
    SELECT trim(f[1], ' ')::BIGINT AS item_id, f[2] AS title, f[3] AS genres, line_id
    FROM movie_fields WHERE len(f) >= 3 AND regexp_full_match(f[1], ' *[0-9]{1,18} *')
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_id DESC) = 1)"""

# genres, named: genre lists exploded into rows, and titles parsed into name and release year.
PARSED_CATALOGUE = """
genres AS (
    SELECT DISTINCT item_id, trim(piece, ' ') AS genre
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> ''),
named AS (
    SELECT item_id, trim(title, ' ') AS trimmed,
        try_cast(regexp_extract(trimmed, '[(]([0-9]{4})[)]$', 1) AS INT) AS release_year,
        if(release_year IS NULL, trimmed, trim(trimmed[:-7], ' ')) AS name
    FROM movies)"""

_CELLS_QUERY = """
    SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n, sum(rating) AS stars,
        min(ts) AS first_ts
    FROM rated GROUP BY ALL"""

# cells: the user-item rating matrix. Requires a `rated` CTE.
CELLS = f"cells AS ({_CELLS_QUERY})"

STORED_CELLS = f"{USABLE_RATINGS}, {CELLS}"

# split, test, cells: all stored cells labelled train or test, the test set, and the training matrix.
HELD_OUT_CELLS = f"""{USABLE_RATINGS},
split AS (
    SELECT *, if(
        row_number() OVER (PARTITION BY user_id ORDER BY first_ts DESC NULLS LAST, item_id DESC)
            <= count(*) OVER (PARTITION BY user_id) // 5, 'test', 'train') AS split
    FROM ({_CELLS_QUERY})),
test AS (SELECT user_id, item_id, rating FROM split WHERE split = 'test'),
tested AS (SELECT user_id, count(*) AS n_test FROM test GROUP BY ALL),
cells AS (SELECT * FROM split WHERE split = 'train')"""

# targets: the users to compute results for.
REQUESTING_USERS = (
    "targets AS (SELECT DISTINCT user_id FROM rec_requests WHERE user_id NOT NULL)"
)
ALL_USERS = "targets AS (SELECT DISTINCT user_id FROM cells)"

# sizes, overlap, gaps: history sizes, and each target's overlap and Hamming distance to other users.
USER_DISTANCES = """
sizes AS (SELECT user_id, count(*) AS size FROM cells GROUP BY ALL),
overlap AS (
    SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS n_common
    FROM cells a JOIN targets USING (user_id) JOIN cells b USING (item_id) GROUP BY ALL),
gaps AS (
    SELECT a.user_id, b.user_id AS neighbor_id, coalesce(o.n_common, 0) AS n_common,
        a.size + b.size - 2 * coalesce(o.n_common, 0) AS gap
    FROM sizes a JOIN targets USING (user_id) JOIN sizes b ON a.user_id <> b.user_id
    LEFT JOIN overlap o ON o.user_id = a.user_id AND o.neighbor_id = b.user_id)"""

# nearest, candidates: each target's nearest neighbour, and movies rated by it but not by the target.
CANDIDATES = f"""{USER_DISTANCES},
nearest AS (
    SELECT user_id, arg_min(neighbor_id, (gap, neighbor_id)) AS neighbor_id, min(gap) AS gap
    FROM gaps GROUP BY user_id),
candidates AS (
    SELECT n.user_id, c.item_id, n.neighbor_id
    FROM nearest n JOIN cells c ON c.user_id = n.neighbor_id
    ANTI JOIN cells own ON own.user_id = n.user_id AND own.item_id = c.item_id)"""

# items, co_rated: statistics per movie, and per ordered movie pair with a common rater.
CO_RATED = """
items AS (
    SELECT item_id, count(*) AS n_users, sum(rating) AS total, sum(rating * rating) AS squares,
        avg(rating) AS cell_mean, sum(n)::BIGINT AS n_ratings, sum(stars) / sum(n) AS mean_rating,
        everyone, n_users < everyone OR min(rating) < max(rating) AS varies
    FROM cells, (SELECT count(DISTINCT user_id) AS everyone FROM cells)
    GROUP BY item_id, everyone),
co_rated AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_common,
        sum(a.rating * b.rating) AS dot, sum((a.rating - b.rating) ^ 2) AS sq_difference,
        CASE WHEN min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
            THEN corr(a.rating, b.rating) END AS corr
    FROM cells a JOIN cells b USING (user_id) GROUP BY ALL)"""

# compared: all similarity and distance metrics for each movie pair. Requires a `pairs` CTE.
COMPARED_PAIRS = f"""{CO_RATED},
compared AS (
    SELECT pairs.*, coalesce(n_common, 0) AS n_common, corr, sq_difference,
        coalesce(dot, 0) / sqrt(a.squares * b.squares) AS cosine,
        if(item_a = item_b, 0, sqrt(greatest(a.squares + b.squares - 2 * coalesce(dot, 0), 0)))
            AS euclidean,
        CASE WHEN a.varies AND b.varies THEN
            (a.everyone * coalesce(dot, 0) - a.total * b.total)
            / sqrt((a.everyone * a.squares - a.total ^ 2) * (b.everyone * b.squares - b.total ^ 2))
        END AS pearson_filled
    FROM pairs LEFT JOIN co_rated USING (item_a, item_b)
    JOIN items a ON a.item_id = item_a JOIN items b ON b.item_id = item_b)"""

# scores, picks: candidates ranked per user and metric, and the top one. Requires a `candidates` CTE.
SCORES = f"""
pairs AS (
    SELECT user_id, neighbor_id, c.item_id AS item_a, own.item_id AS item_b
    FROM candidates c JOIN cells own USING (user_id)),
{COMPARED_PAIRS},
sums AS (
    SELECT user_id, neighbor_id, item_id, count(corr) AS n_terms, any_value(mean_rating) AS mean,
        coalesce(sum(corr), 0) AS pearson, sum(cosine) AS cosine, sum(euclidean) AS euclidean,
        coalesce(sum(pearson_filled), 0) AS pearson_filled
    FROM compared JOIN items ON item_id = item_a GROUP BY ALL),
scores AS (
    SELECT * EXCLUDE (total), round(total, 6) AS score, row_number() OVER (
        PARTITION BY user_id, metric
        ORDER BY if(metric = 'euclidean', score, -score), item_id)::INT AS rank
    FROM sums UNPIVOT (total FOR metric IN (mean, pearson, cosine, euclidean, pearson_filled))),
picks AS (SELECT * FROM scores WHERE rank = 1)"""

# similar_items: the top 10 neighbours of each movie by cosine similarity.
SIMILAR_ITEMS = f"""{CO_RATED},
similar_items AS (
    SELECT item_a, item_b, n_common, dot / sqrt(a.squares * b.squares) AS cosine,
        row_number() OVER (PARTITION BY item_a ORDER BY round(cosine, 6) DESC, item_b)::INT AS rank
    FROM co_rated JOIN items a ON a.item_id = item_a JOIN items b ON b.item_id = item_b
    WHERE item_a <> item_b QUALIFY rank <= 10)"""

# popular: the top 10 movies by number of raters that each target user has not rated.
POPULAR_UNSEEN = """
popular AS (
    SELECT user_id, item_id, n_users,
        row_number() OVER (PARTITION BY user_id ORDER BY n_users DESC, item_id)::INT AS rank
    FROM (FROM targets, (SELECT item_id, count(*) AS n_users FROM cells GROUP BY ALL))
    ANTI JOIN cells USING (user_id, item_id) QUALIFY rank <= 10)"""
