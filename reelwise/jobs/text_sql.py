"""DuckDB SQL equivalents of the text jobs."""

from reelwise.plans.plans_sql import OVERVIEW_WORDS_CTE, WORD_PATTERN

_TOKENS = f"""{OVERVIEW_WORDS_CTE},
tokens AS (
    SELECT 'overview' AS column_name, row_id, folded AS token FROM overview_words
    UNION ALL SELECT 'keywords', row_id, unnest(string_split(coalesce(keywords, 'None'), '-')) FROM movies
),
token_counts AS (SELECT column_name, token, count(*) AS n FROM tokens GROUP BY ALL)"""

CLEAN_OVERVIEWS = f"""WITH {OVERVIEW_WORDS_CTE}
SELECT row_id, normalised,
       coalesce(string_agg(word, ' ' ORDER BY place), left(normalised, 0)) AS without_stop_words,
       coalesce(string_agg(folded, ' ' ORDER BY place), left(normalised, 0)) AS cleaned,
       if(normalised IS NULL, NULL, count(word))::INT AS n_words
FROM normalised LEFT JOIN overview_words USING (row_id) GROUP BY row_id, normalised"""

FOLD_ACCENTS = """
SELECT row_id, folded[1] AS title_folded, folded[2] AS tagline_folded, folded[3] AS keywords_folded
FROM (SELECT row_id, list_transform([title, tagline, keywords], lambda text: array_to_string(
                 list_transform(regexp_extract_all(text, '(?s).'), lambda letter: coalesce(folds[letter], letter)),
                 '')) AS folded
      FROM movies, (SELECT map(list(source_char), list(ascii_text)) AS folds FROM ascii_folds))"""

TEXT_STATISTICS = f"""
SELECT row_id, len(regexp_extract_all(overview, '{WORD_PATTERN}'))::INT AS overview_n_words,
       length(overview) / nullif(overview_n_words, 0) AS overview_avg_len_words,
       len(regexp_extract_all(tagline, '{WORD_PATTERN}'))::INT AS tagline_n_words,
       length(tagline) / nullif(tagline_n_words, 0) AS tagline_avg_len_words
FROM movies"""

OVERVIEW_SENTIMENT = rf"""WITH
words AS (
    SELECT row_id, regexp_replace(unnest(pieces), '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g') AS token,
           generate_subscripts(pieces, 1) AS place
    FROM (SELECT row_id, regexp_extract_all(lower(overview), '{WORD_PATTERN}') AS pieces FROM movies)
),
valued AS (
    SELECT row_id, coalesce(valence, 0) * pow(-0.74,
               count(*) FILTER (token IN ('not', 'never', 'nor', 'none', 'without') OR token LIKE '%n''t')
               OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)) AS v
    FROM words LEFT JOIN sentiment_lexicon USING (token) WHERE token <> ''
),
tones AS (
    SELECT row_id, sum(if(v < 0, 1 - v, 0)) / sum(abs(v) + 1) AS neg, count_if(v = 0) / sum(abs(v) + 1) AS neu,
           sum(if(v > 0, v + 1, 0)) / sum(abs(v) + 1) AS pos, round(sum(v) / sqrt(sum(v) ^ 2 + 15), 4) AS compound
    FROM valued GROUP BY row_id
)
SELECT row_id, coalesce(neg, blank) AS neg, coalesce(neu, blank) AS neu, coalesce(pos, blank) AS pos,
       coalesce(compound, blank) AS compound
FROM (SELECT row_id, if(overview IS NULL, NULL, 0) AS blank FROM movies) LEFT JOIN tones USING (row_id)"""

VOCABULARY_COUNTS = f"WITH {_TOKENS} SELECT * FROM token_counts"

VOCABULARY_SUMMARY = f"""WITH {_TOKENS},
longest AS (
    SELECT column_name, max(size)::INT AS longest_document
    FROM (SELECT column_name, row_id, count(*) AS size FROM tokens GROUP BY ALL) GROUP BY ALL
)
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, token))::INT AS rank, token, n,
       count(*) OVER (PARTITION BY column_name) AS vocabulary_size, longest_document
FROM token_counts JOIN longest USING (column_name) QUALIFY rank <= 5"""

TERM_CLOUD_WEIGHTS = r"""
SELECT column_name, term, count(*) AS n, n / max(n) OVER (PARTITION BY column_name) AS weight
FROM (SELECT column_name, unnest(regexp_extract_all(lower(text), '\pL{2,}')) AS term
      FROM (UNPIVOT movies ON overview, tagline, keywords INTO NAME column_name VALUE text)
      WHERE md5('0:' || row_id) < '1999999a')
WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY column_name, term
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, term) <= 200"""
