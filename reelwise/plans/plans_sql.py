"""DuckDB common table expressions (CTEs) equivalent to the shared plans, used by each job's companion SQL.

Input tables must be registered as views of the same name. NaN is detected with `isfinite`, because DuckDB
evaluates `isnan` against Parquet statistics, which exclude NaN.
"""

_NAN_TO_NULL_SQL = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}"
    for name in (
        "popularity",
        "budget",
        "revenue",
        "runtime",
        "vote_average",
        "vote_count",
    )
)

MOVIES_CTE = f"cleaned_movies AS (SELECT * REPLACE ({_NAN_TO_NULL_SQL}) FROM movies)"

CATALOGUE_CTE = MOVIES_CTE + """,
catalogue AS (
    SELECT * EXCLUDE (title, release_date, released),
           year(released)::INT AS year, month(released)::INT AS month, day(released)::INT AS day
    FROM (SELECT *, CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND release_date >= '0001'
                         THEN try_cast(release_date AS DATE) END AS released
          FROM cleaned_movies)
),
eligible AS (
    SELECT * FROM catalogue
    WHERE genres IS NOT NULL AND runtime IS NOT NULL AND year IS NOT NULL AND vote_average > 0
),
cohort AS (
    SELECT *, if(vote_average <= 6.5, 'Malo', 'Buena') AS class_name, (vote_average <= 6.5)::INT AS label,
           if(md5('12345:' || row_id) < '4ccccccd', 'test', 'train') AS split
    FROM eligible WHERE overview IS NOT NULL AND budget > 0 AND vote_average <= 10
)"""

PROFILES_CTE = f"""{CATALOGUE_CTE},
matches AS (
    SELECT user_id, movie_id, row_id, genres, if(rating > 7 AND isfinite(rating), 1, 0) AS liked,
           coalesce(popularity, 0) AS popularity, year, runtime, vote_average
    FROM ratings JOIN eligible ON movie_id = id
),
profiles AS (
    SELECT user_id, count(*) AS n, median(popularity) AS popularity_median, median(year::DOUBLE) AS year_median,
           median(runtime) AS runtime_median, median(vote_average) AS vote_average_median
    FROM matches GROUP BY user_id
)"""

INDICATORS_CTE = """
eligible_elements AS (
    SELECT row_id, 'genre_' AS prefix, unnest(string_split(genres, '-')) AS element FROM eligible
    UNION ALL SELECT row_id, 'original_language_', original_language FROM eligible
),
held_indicators AS (
    SELECT row_id, prefix || if(element IS NOT NULL AND 20 * count(*) OVER (PARTITION BY prefix, element)
                                > count(*) OVER (PARTITION BY prefix), element, 'OTROS') AS indicator
    FROM eligible_elements
),
indicators AS (
    SELECT e.row_id, names.indicator, e.id, count(held.row_id)::INT AS n
    FROM eligible e
    JOIN (SELECT indicator FROM held_indicators
          UNION SELECT unnest(['genre_OTROS', 'original_language_OTROS'])) names ON true
    LEFT JOIN held_indicators held ON held.row_id = e.row_id AND held.indicator = names.indicator
    GROUP BY ALL
)"""

SEGMENTS_CTE = f"""{PROFILES_CTE},
user_values AS (
    UNPIVOT (SELECT * REPLACE (n::DOUBLE AS n) FROM profiles)
    ON COLUMNS(* EXCLUDE user_id) INTO NAME variable VALUE x
),
centre_values AS (
    SELECT segment_id, variable, centre, span
    FROM (UNPIVOT segment_centres ON COLUMNS(* EXCLUDE segment_id) INTO NAME variable VALUE centre)
    JOIN (SELECT variable, coalesce(nullif(max(x) - min(x), 0), 1) AS span FROM user_values GROUP BY ALL)
    USING (variable)
),
segments AS (
    SELECT user_id, segment_id, sqrt(sum(((x - centre) / span) ^ 2)) AS distance
    FROM user_values JOIN centre_values USING (variable)
    GROUP BY user_id, segment_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY distance, segment_id) = 1
)"""

# The tokens of each overview with their positions, before and after ASCII folding.
OVERVIEW_WORDS_CTE = r"""
normalised AS (
    SELECT row_id, regexp_replace(array_to_string(regexp_extract_all(lower(overview), '[\pL\pN_]{3,}'), ' '),
                                  '\p{Nd}+', ' ', 'g') AS normalised
    FROM movies
),
kept_words AS (
    SELECT * FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
                   FROM (SELECT row_id, string_split(normalised, ' ') AS words FROM normalised))
    WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
),
spellings AS (
    SELECT word, string_agg(coalesce(ascii_text, word[place]), '' ORDER BY place) AS folded
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM (SELECT DISTINCT word FROM kept_words))
    LEFT JOIN ascii_folds ON source_char = word[place]
    GROUP BY word
),
overview_words AS (SELECT * FROM kept_words JOIN spellings USING (word))"""

COHORT_CATEGORIES_CTE = f"""{CATALOGUE_CTE},
genre_elements AS (
    SELECT row_id, split, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM (SELECT *, string_split(genres, '-') AS elements FROM cohort)
),
kept_genres AS (
    SELECT element AS genre FROM genre_elements WHERE split = 'train'
    GROUP BY element QUALIFY 20 * count(*) > sum(count(*)) OVER ()
    UNION SELECT 'OTROS'
),
genre_counts AS (
    SELECT row_id, genre, count_if(own = genre)::INT AS n, string_agg(own, '-' ORDER BY place) AS collapsed
    FROM (SELECT row_id, place, coalesce(genre, 'OTROS') AS own
          FROM genre_elements LEFT JOIN kept_genres ON genre = element), kept_genres
    GROUP BY row_id, genre
),
kept_languages AS (
    SELECT original_language AS language FROM cohort WHERE split = 'train' AND original_language IS NOT NULL
    GROUP BY original_language QUALIFY 10 * count(*) > sum(count(*)) OVER ()
    UNION SELECT 'OTROS'
),
language_flags AS (
    SELECT row_id, language, (row_number() OVER (PARTITION BY row_id ORDER BY language) - 1)::INT AS language_no,
           (own = language)::INT AS flag
    FROM (SELECT row_id, coalesce(language, 'OTROS') AS own
          FROM cohort LEFT JOIN kept_languages ON language = original_language), kept_languages
)"""

TERM_WEIGHTS_CTE = f"""{COHORT_CATEGORIES_CTE}, {OVERVIEW_WORDS_CTE},
term_counts AS (
    SELECT text, row_id, split, term, count(*) AS n
    FROM (SELECT 'overview' AS text, row_id, folded AS term FROM overview_words WHERE length(folded) >= 2
          UNION ALL SELECT 'keywords', row_id, unnest(string_split(lower(coalesce(keywords, 'none')), '-')) FROM movies)
    JOIN cohort USING (row_id) GROUP BY ALL
),
vocabularies AS (
    SELECT text, term, ln((1 + (SELECT count(*) FROM cohort WHERE split = 'train')) / (1 + count(*))) + 1 AS idf
    FROM term_counts WHERE split = 'train' GROUP BY text, term
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY sum(n) DESC, term) <= 100
),
term_weights AS (
    SELECT text, row_id, term, idf, n * idf / sqrt(sum((n * idf) ^ 2) OVER (PARTITION BY text, row_id)) AS weight
    FROM term_counts JOIN vocabularies USING (text, term)
)"""

# One row per cohort row and feature, including zero values.
FEATURES_CTE = f"""{TERM_WEIGHTS_CTE},
raw_features AS (
    FROM (UNPIVOT (SELECT row_id, year::DOUBLE AS year, month::DOUBLE AS month, budget, runtime FROM cohort)
          ON COLUMNS(* EXCLUDE row_id) INTO NAME feature VALUE raw)
    UNION ALL SELECT row_id, 'genre_' || genre, n FROM genre_counts
    UNION ALL SELECT row_id, 'original_language_' || language, flag FROM language_flags
    UNION ALL SELECT row_id, text || '_' || term, coalesce(weight, 0)
    FROM (SELECT row_id, text, term FROM cohort, vocabularies) LEFT JOIN term_weights USING (row_id, text, term)
),
features AS (
    SELECT row_id, feature, split, label, raw, (raw - low) / coalesce(nullif(high - low, 0), 1) AS scaled
    FROM (SELECT row_id, feature, split, label, raw,
                 min(raw) FILTER (split = 'train') OVER (PARTITION BY feature) AS low,
                 max(raw) FILTER (split = 'train') OVER (PARTITION BY feature) AS high
          FROM raw_features JOIN cohort USING (row_id))
)"""

PREDICTIONS_CTE = """
votes AS (
    SELECT *, if(isfinite(logistic_score), logistic_score > 0.5, NULL)::INT AS logistic,
           if(isfinite(forest_score), forest_score > 0.5, NULL)::INT AS forest,
           if(isfinite(knn_score), knn_score > 0.5, NULL)::INT AS knn,
           list_count([logistic, forest, knn])::INT AS n_votes, (list_avg([logistic, forest, knn]) > 0.5)::INT AS vote
    FROM score_log
),
predictions AS (
    FROM (UNPIVOT votes ON logistic, forest, knn, vote INTO NAME model VALUE predicted) WHERE actual IN (0, 1)
),
test_predictions AS (FROM predictions WHERE split_name = 'test')"""

# Matches one or more characters that are not Unicode whitespace.
WORD_PATTERN = r"[^\t-\r\x{85}\pZ]+"
