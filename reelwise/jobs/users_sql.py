"""DuckDB SQL equivalents of the exact (non-approximate) user jobs."""

from reelwise.plans.plans_sql import CATALOGUE_CTE, INDICATORS_CTE, PROFILES_CTE

ENCODE_SEGMENTATION_MOVIES = (
    f"WITH {CATALOGUE_CTE}, {INDICATORS_CTE} SELECT * FROM indicators"
)

RATED_MOVIES = f"""WITH {PROFILES_CTE}
SELECT * EXCLUDE genres, (liked * len(string_split(genres, '-')))::INT AS liked_genres FROM matches"""

USER_PROFILES = f"WITH {PROFILES_CTE} SELECT * FROM profiles"

USER_AFFINITIES = f"""WITH {PROFILES_CTE}, {INDICATORS_CTE}
SELECT user_id, indicator, sum(liked * n)::BIGINT AS liked_sum
FROM matches JOIN indicators USING (row_id) GROUP BY ALL"""
