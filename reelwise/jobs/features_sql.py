"""DuckDB SQL reference implementations of the feature jobs whose results can be reproduced exactly."""

from reelwise.plans.plans_sql import (
    CATALOGUE_CTE,
    COHORT_CATEGORIES_CTE,
    FEATURES_CTE,
    OVERVIEW_WORDS_CTE,
    TERM_WEIGHTS_CTE,
)

# Requires a preceding `words` CTE with columns row_id, place and word.
_SEQUENCES = """
word_ids AS (
    SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS word_id
    FROM words JOIN cohort USING (row_id) WHERE split = 'train' GROUP BY word QUALIFY word_id < {id_limit}
),
known AS (SELECT row_id, list(word_id ORDER BY place) AS ids FROM words JOIN word_ids USING (word) GROUP BY row_id)
SELECT row_id, split, coalesce(len(ids), 0)::INT AS n_known, list_concat(repeat([0], 100), ids)[-100:] AS token_ids
FROM cohort LEFT JOIN known USING (row_id)"""

ENCODE_GENRES = f"WITH {COHORT_CATEGORIES_CTE} SELECT * FROM genre_counts"

ENCODE_LANGUAGES = f"WITH {COHORT_CATEGORIES_CTE} SELECT * FROM language_flags"

SCALE_NUMERIC_FEATURES = f"""WITH {FEATURES_CTE}
SELECT row_id, split, max(scaled) FILTER (feature = 'year') AS year_scaled,
       max(scaled) FILTER (feature = 'month') AS month_scaled, max(scaled) FILTER (feature = 'budget') AS budget_scaled,
       max(scaled) FILTER (feature = 'runtime') AS runtime_scaled
FROM features GROUP BY ALL"""

OVERVIEW_TFIDF = f"WITH {TERM_WEIGHTS_CTE} SELECT * EXCLUDE text FROM term_weights WHERE text = 'overview'"

KEYWORD_TFIDF = f"WITH {TERM_WEIGHTS_CTE} SELECT * EXCLUDE text FROM term_weights WHERE text = 'keywords'"

OVERVIEW_SEQUENCES = f"""WITH {CATALOGUE_CTE}, {OVERVIEW_WORDS_CTE},
words AS (
    SELECT row_id, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS place
    FROM (SELECT row_id, regexp_extract_all(string_agg(folded, ' ' ORDER BY place), '[^ _]+') AS pieces
          FROM overview_words GROUP BY row_id)
), {_SEQUENCES.format(id_limit=10_000)}"""

KEYWORD_SEQUENCES = rf"""WITH {CATALOGUE_CTE},
words AS (
    SELECT row_id, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS place
    FROM (SELECT row_id, regexp_extract_all(lower(coalesce(keywords, 'none')), '(?:''|[^ \t\n[:punct:]])+') AS pieces
          FROM movies)
), {_SEQUENCES.format(id_limit=7_000)}"""

MOVIE_FEATURES = f"WITH {FEATURES_CTE} SELECT row_id, feature, split, scaled FROM features WHERE scaled <> 0"

# Covers only the vocabulary of `word_vectors`; the vectors themselves cannot be reproduced in SQL.
TRAINING_TOKEN_COUNTS = f"""WITH {CATALOGUE_CTE}, {OVERVIEW_WORDS_CTE},
train AS (SELECT * FROM cohort JOIN normalised USING (row_id) WHERE split = 'train'),
tokens AS (
    SELECT 'overview' AS column_name, unnest(regexp_extract_all(normalised, '[^ ]+')) AS token FROM train
    UNION ALL SELECT 'keywords', unnest(string_split(coalesce(keywords, 'None'), '-')) FROM train
)
SELECT column_name, token, count(*) AS n FROM tokens GROUP BY ALL"""
