"""Schemas of all input tables, as mappings of column name to type in stored column order."""

from collections.abc import Mapping

MOVIE_COLUMNS = {
    "id": "bigint",
    "title": "string",
    "genres": "string",
    "original_language": "string",
    "overview": "string",
    "popularity": "double",
    "release_date": "string",
    "budget": "double",
    "revenue": "double",
    "runtime": "double",
    "status": "string",
    "tagline": "string",
    "vote_average": "double",
    "vote_count": "double",
    "keywords": "string",
    "poster_path": "string",
    "backdrop_path": "string",
}

SNAPSHOT_COLUMNS = {
    **{
        name: dtype
        for name, dtype in MOVIE_COLUMNS.items()
        if name not in ("title", "release_date")
    },
    "year": "int",
    "month": "int",
    "day": "int",
}

PROFILE_COLUMNS = {
    "n": "bigint",
    "popularity_median": "double",
    "year_median": "double",
    "runtime_median": "double",
    "vote_average_median": "double",
}

TABLE_SCHEMAS = {
    "movies": {"row_id": "bigint", **MOVIE_COLUMNS},
    "catalogue_snapshot": {"row_id": "bigint", **SNAPSHOT_COLUMNS},
    "ratings": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rated_at": "timestamp_ntz",
    },
    "movie_archives": {
        "archive_id": "bigint",
        "file_name": "string",
        "exported_at": "timestamp_ntz",
        "zip_bytes": "binary",
    },
    "rating_files": {
        "file_id": "bigint",
        "file_name": "string",
        "exported_at": "timestamp_ntz",
        "feather_bytes": "binary",
    },
    "movie_requests": {
        "request_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "genres": "string",
        "original_language": "string",
        "overview": "string",
        "release_year": "int",
        "release_month": "int",
        "budget": "double",
        "runtime": "double",
        "keywords": "string",
    },
    "profile_requests": {
        "request_id": "bigint",
        "submitted_at": "timestamp_ntz",
        **PROFILE_COLUMNS,
    },
    "score_log": {
        "entry_id": "bigint",
        "run_id": "bigint",
        "feature_set": "string",
        "tuning": "string",
        "split_name": "string",
        "actual": "int",
        "logistic_score": "double",
        "forest_score": "double",
        "knn_score": "double",
        "logged_at": "timestamp_ntz",
    },
    "segment_centres": {
        "segment_id": "bigint",
        **dict.fromkeys(PROFILE_COLUMNS, "double"),
    },
    "network_weights": {
        "layer_name": "string",
        "unit_no": "int",
        "input_name": "string",
        "weight": "double",
    },
    "stop_words": {"word": "string", "list_name": "string"},
    "ascii_folds": {"source_char": "string", "ascii_text": "string"},
    "sentiment_lexicon": {"token": "string", "valence": "double"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
