"""Input table schemas and the valid values for their columns."""

TABLES = {
    "ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT",
    "movies": "item_id BIGINT, title STRING, genres STRING",
    "user_profiles": "user_id BIGINT, gender STRING, age INT, occupation INT, zip_code STRING",
    "rating_lines": "line_id BIGINT, file_name STRING, line STRING",
    "movie_lines": "line_id BIGINT, line BINARY",
    "user_lines": "line_id BIGINT, line STRING",
    "rec_requests": "request_id BIGINT, user_id BIGINT, ts BIGINT",
    "movie_pairs": "item_a BIGINT, item_b BIGINT",
    "featured_movies": "slot BIGINT, item_id BIGINT",
}

# Ordered fields of the three text formats. Profile codes are validated after parsing.
RATING_FIELDS = {"user_id": int, "item_id": int, "rating": float, "ts": int}
MOVIE_FIELDS = {"item_id": int, "title": str, "genres": str}
USER_FIELDS = {
    "user_id": int,
    "gender": str,
    "age": str,
    "occupation": str,
    "zip_code": str,
}

CATALOGUE_ENCODING = "ISO-8859-1"

MIN_RATING, MAX_RATING = 1.0, 5.0

# Minimum number of distinct movies that every user is expected to have rated.
MIN_MOVIES_PER_USER = 20

GENDERS = ("M", "F")

# Age codes mapped to their age band labels.
AGE_BANDS = {
    1: "Under 18",
    18: "18-24",
    25: "25-34",
    35: "35-44",
    45: "45-49",
    50: "50-55",
    56: "56+",
}

# Occupation labels, indexed by their 0-based code.
OCCUPATIONS = (
    "other",
    "academic/educator",
    "artist",
    "clerical/admin",
    "college/grad student",
    "customer service",
    "doctor/health care",
    "executive/managerial",
    "farmer",
    "homemaker",
    "K-12 student",
    "lawyer",
    "programmer",
    "retired",
    "sales/marketing",
    "scientist",
    "self-employed",
    "technician/engineer",
    "tradesman/craftsman",
    "unemployed",
    "writer",
)
MAX_OCCUPATION_CODE = len(OCCUPATIONS) - 1

# Valid genre names in the movie catalogue.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children's",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)
