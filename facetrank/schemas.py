"""Schemas for the inputs and stored tables."""

# Input schemas. All exported fields are strings. Timestamps are stored in UTC and read as instants, so
# results do not depend on the session time zone.
_RAW_MOVIE_FIELDS = "id string, title string, release_date string, genres string, vote_average string, vote_count string"
RAW_MOVIES = f"{_RAW_MOVIE_FIELDS}, original_language string, overview string"
RAW_CREDITS = "id string, cast_list string, crew_list string"
RAW_RATINGS = "user_id string, movie_id string, rating string, rated_epoch string"
EXPORT_FILES = "file_name string, file_kind string, csv_text string"
MOVIE_UPDATES = (
    f"update_id bigint, changed_at timestamp, is_deleted boolean, {_RAW_MOVIE_FIELDS}"
)
CREDIT_UPDATES = f"update_id bigint, changed_at timestamp, {RAW_CREDITS}"
SEARCH_REQUESTS = (
    "query_id bigint, requested_at timestamp, actors string, genres string, top_k int"
)
SEARCH_FEEDBACK = (
    "query_id bigint, movie_id string, reacted_at timestamp, chosen boolean"
)
SAVED_SEARCHES = "search_id bigint, actors string, genres string, top_k int"

# Required headers for each CSV export type, mapped to their input column names.
EXPORT_HEADERS = {
    "movies": {
        "id": "id",
        "title": "title",
        "release_date": "release_date",
        "genres": "genres",
        "vote_average": "vote_average",
        "vote_count": "vote_count",
    },
    "credits": {"id": "id", "cast": "cast_list", "crew": "crew_list"},
    "ratings": {
        "userId": "user_id",
        "movieId": "movie_id",
        "rating": "rating",
        "timestamp": "rated_epoch",
    },
}

# Fields of the nested records in list-valued columns.
GENRE_FIELDS = {"id": "bigint", "name": "string"}
CREDIT_FIELDS = {
    "id": "bigint",
    "name": "string",
    "character": "string",
    "job": "string",
    "department": "string",
    "order": "int",
    "cast_id": "bigint",
    "credit_id": "string",
    "gender": "int",
    "profile_path": "string",
}

# Stored table schemas.
MOVIES = "movieId bigint, title string, year int, genres array<string>, vote_average double, vote_count bigint"
ROLES = "movieId bigint, personId bigint, name string, role string, character string, job string, department string"
PEOPLE = "personId bigint, name string, name_count bigint, movie_count bigint"
RATINGS = "userId bigint, movieId bigint, rating double, ts timestamp"
GENRE_INDEX = "genre string, movieId bigint"
ACTOR_INDEX = "name string, name_norm string, movieId bigint, character string"
CREW_INDEX = (
    "name string, name_norm string, movieId bigint, job string, department string"
)
SCORE_WEIGHTS = "feature string, weight double"
ANSWERS = "query_id bigint, rank int, score double, movieId bigint, title string, year int, explanation string"
MOVIE_VERSIONS = f"{MOVIES}, update_id bigint, valid_from timestamp, valid_to timestamp"
IDENTITIES = "personId bigint, name_norm string, identity_id bigint, identity_name string, movie_count bigint, evidence string"
