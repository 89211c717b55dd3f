"""DuckDB SQL equivalents of the ingest jobs that can be expressed in SQL."""

from reelwise.plans.plans_sql import CATALOGUE_CTE, MOVIES_CTE

CATALOGUE_SNAPSHOT = f"WITH {CATALOGUE_CTE} SELECT * FROM catalogue"

CATALOGUE_CSV_ROUNDTRIP = f"""WITH {MOVIES_CTE}
SELECT * REPLACE (
    nullif(title, '') AS title, nullif(genres, '') AS genres, nullif(original_language, '') AS original_language,
    nullif(overview, '') AS overview, nullif(release_date, '') AS release_date, nullif(status, '') AS status,
    nullif(tagline, '') AS tagline, nullif(keywords, '') AS keywords, nullif(poster_path, '') AS poster_path,
    nullif(backdrop_path, '') AS backdrop_path)
FROM cleaned_movies"""
