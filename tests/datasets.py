"""Small test datasets. All users, titles and lines are synthetic, including the invalid ones."""

import random

NAN = float("nan")
SECONDS_PER_DAY = 86_400
START_TS = 1_650_000_000
HUGE_ID = 2**62

# user: {movie: rating}. Small enough to verify by hand, and the recommenders give different results.
WORKED_EXAMPLE = {
    1: {10: 2, 20: 1, 30: 4},
    2: {10: 4, 20: 5, 30: 3, 40: 5, 50: 3},
    3: {10: 4, 20: 3, 30: 1, 40: 2, 50: 3, 60: 3},
    4: {10: 1, 20: 1, 40: 3, 50: 5, 60: 3},
    5: {20: 4, 30: 4, 40: 3, 50: 4, 60: 3},
    6: {70: 1},
    7: {100: 3},
}


def make_ratings(histories: dict) -> list[tuple]:
    """Build rating rows from ``{user: {movie: rating}}``, or ``{user: movies}`` with a rating of 3."""
    return [
        (
            user,
            item,
            float(movies[item] if isinstance(movies, dict) else 3),
            START_TS + item,
        )
        for user, movies in histories.items()
        for item in movies
    ]


def as_line(row: tuple) -> str:
    return "::".join(map(str, row))


def _make_edge_case_ratings(rng: random.Random) -> list[tuple]:
    def generate_ratings(user: int, movies) -> list[tuple]:
        base_ts = START_TS + rng.randrange(90) * SECONDS_PER_DAY
        timestamps = [
            base_ts + rng.choice([0, 0, 900, 1800, 3601, 9 * SECONDS_PER_DAY])
            for _ in movies
        ]
        return [
            (user, m, rng.choice([1, 2, 3, 3.5, 4, 5]), t)
            for m, t in zip(movies, timestamps)
        ]

    ratings = []
    for user in range(1, 46):
        movie_pool = range(2 + user % 3 * 12, 18 + user % 3 * 12)
        ratings += generate_ratings(
            user, rng.sample(movie_pool, rng.randint(2, 13)) + [1] * (user % 4 > 0)
        )
    for active_user in range(50, 62):
        ratings += generate_ratings(
            active_user, rng.sample(range(1, 25), rng.randint(21, 24))
        )
    for same_movies_user in range(70, 85):
        ratings += generate_ratings(same_movies_user, [1, 3, 5, 7, 9, 11])
    ratings += generate_ratings(90, range(1, 80)) + generate_ratings(
        91, range(30, 90, 2)
    )
    ratings += (
        generate_ratings(92, [1] * 150)
        + generate_ratings(93, [500])
        + generate_ratings(94, [501, 502])
    )
    ratings += generate_ratings(HUGE_ID, [1, 2, 3, HUGE_ID, -4]) + generate_ratings(
        -7, [2, 3, HUGE_ID, -4, 0, 6]
    )
    ratings += [(95, movie, 5.0, START_TS) for movie in range(2, 12)]
    ratings += [
        (96, movie, 4.0, ts)
        for movie, ts in enumerate([None, 0, -1, START_TS * 1000, 1], 2)
    ]
    ratings += [(96, 7, 1.0, 2**31 - 1), (96, 8, 2.0, 2**31), (96, 2, 5.0, None)]
    ratings += [
        (97, 600, rating, START_TS) for rating in (None, NAN, NAN, 0.0, -1.0, 6.0, 0.5)
    ]
    ratings += [
        (None, 2, 3.0, START_TS),
        (1, None, 3.0, START_TS),
        *[(None, None, None, None)] * 2,
    ]
    ratings += rng.sample(ratings, 30)
    rng.shuffle(ratings)
    return ratings


_MALFORMED_RATING_LINES = [
    "",
    "1::2::3",
    "user::movie::rating::time",
    "1,2,3,4",
    "1:::2::3::4",
    "-1::2::3::4",
    "+1::2::3::4",
    "1::2::3.::4",
    "1::2::1e0::4",
    "1::2::NaN::4",
    "1::2::3::4\n",
    "1::2::\t3::4",
    "１::2::3::4",
    "1234567890123456789::2::3::4",
    "x" * 5000,
]
_VALID_RATING_LINES = [
    " 1 :: 02 :: 4.0 :: 007 ",
    "1::2::4::7::extra::",
    "999999999999999999::2::3.5::0",
    "1::2::0.99::4",
    "1::2::5.01::4",
    f"1::2::{'9' * 30}::4",
]

_MOVIES = [
    (1, "Paper Harbour (1994)", "Drama|Comedy"),
    (2, "paper  HARBOUR  (1994) ", " Drama |Drama|"),
    (3, "Paper Harbor (1994)", "drama"),
    (4, "Paper Arbor (1994)", ""),
    (5, "Paper Harbour (1995)", None),
    (6, "Café Ωmega 🎬 (2001)", "Children's|Film-Noir"),
    (7, "CAFÉ ωMEGA 🎞 (2001)", "|| |"),
    (8, None, "War"),
    (9, "  ", "War"),
    (10, "(1994)", "War"),
    (11, "A (1994)", "Westren"),
    (12, "B (1994)", "Drama"),
    (13, "No Year (94)", "Drama"),
    (14, "1984 (Remake) (1984)", "Sci-Fi"),
    (15, f"{'Long Story ' * 40}(0007)", "Drama"),
    (16, f"{'Long Story ' * 23}Long Stor {'Long Story ' * 16}(0007)", "Drama"),
    (17, "Paper Harbour (1994)\n", "Drama"),
    (600, "Never Usably Rated (1990)", "Horror"),
    (700, "Never Rated (1990)", "Horror"),
    (HUGE_ID, '"Quoted" Tale (1990)', "Drama"),
]

_MOVIE_LINES = [
    "1::Paper Harbour (1994)::Drama|Comedy",
    "2::Old Name (1994)::Drama",
    ' 002 ::"Café: Uno, El (1995):: Drama ',
    "2::too short",
    "5::Paper Harbour (1995)::",
    "8::::War",
    "20::Part One::Part Two::Drama",
    "21::\x00\x85\xff::War",
    "x::bad::Drama",
    "",
]

_USER_LINES = [
    "1::F::25::12::01234",
    " 1 :: m :: 01 :: 07 :: 00501-1234 ::extra",
    "2::X::26::21::",
    "3::::018::-1::  ",
    "4::F::56::20",
    "five::F::25::12::01234",
    "",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build input tables that cover edge cases.

    These include a hot-key movie, users who rated the same movies, very long and very short
    histories, ties, extreme IDs and invalid rows.
    """
    rng = random.Random(11)
    ratings = _make_edge_case_ratings(rng)
    valid_lines = [
        as_line(row)
        for row in ratings
        if None not in row and min(row) > 0 and row[2] <= 5
    ]
    new_lines = [
        as_line((u, rng.randint(1, 45), rng.randint(1, 5), START_TS))
        for u in range(110)
    ]
    files = {
        "a.dat": valid_lines[:300] + _VALID_RATING_LINES,
        "A.dat": new_lines + _MALFORMED_RATING_LINES + new_lines[:20],
        "b c.dat": _MALFORMED_RATING_LINES[:1],
    }
    rating_lines = [(name, line) for name, lines in files.items() for line in lines]
    request_user_ids = [
        None,
        None,
        1,
        1,
        1000,
        97,
        90,
        93,
        70,
        84,
        HUGE_ID,
        *range(2, 60, 4),
    ]
    requests = [
        (request_id, user, START_TS + request_id)
        for request_id, user in enumerate(request_user_ids)
    ]
    movie_ids = [None, 1, 1, 2, 3, 14, 20, 30, 32, 70, 500, 501, 502, 600, 700, HUGE_ID]
    return {
        "ratings": ratings,
        "movies": _MOVIES,
        "user_profiles": [
            (
                user,
                rng.choice(["M", "M", "F", "F", "f", "", "unknown", None]),
                rng.choice([18, 18, 25, 25, 7, None]),
                rng.choice([0, 0, 0, 4, 99, user + 100, None]),
                rng.choice(["01234", "01234", " 01234 ", "1234", "01234-5", " ", None]),
            )
            for user in range(3, 125)
        ],
        "rating_lines": [(3 * index, *line) for index, line in enumerate(rating_lines)],
        "movie_lines": [
            (n, line.encode("latin-1")) for n, line in enumerate(_MOVIE_LINES)
        ],
        "user_lines": list(enumerate(_USER_LINES)),
        "rec_requests": requests + requests[:4],
        "movie_pairs": [
            (item_a, item_b) for item_a in movie_ids for item_b in movie_ids
        ],
        "featured_movies": [
            (1, 1),
            (2, 3),
            (3, 3),
            (4, 600),
            (6, HUGE_ID),
            (8, 700),
            (9, 2),
        ],
    }
