"""DuckDB SQL equivalents of the exact (non-approximate) profiling jobs."""

from reelwise.plans.plans_sql import (
    CATALOGUE_CTE,
    COHORT_CATEGORIES_CTE,
    MOVIES_CTE,
    WORD_PATTERN,
)

_NUMBERS = f"""{CATALOGUE_CTE},
numbers AS (
    UNPIVOT (SELECT popularity, budget, revenue, runtime, vote_average, vote_count,
                    year::DOUBLE AS year, month::DOUBLE AS month, day::DOUBLE AS day FROM catalogue)
    ON COLUMNS(*) INTO NAME variable VALUE x
)"""

_CELLS = """
cells AS (
    FROM (SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM catalogue)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
)"""

_QUARTILES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3"

_HISTOGRAMS = """
ranges AS (
    SELECT variable, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM numbers GROUP BY variable
),
histograms AS (
    SELECT variable, bin::INT AS bin, round(lo + bin * (hi - lo) / 10, 9) AS bin_lo,
           round(lo + (bin + 1) * (hi - lo) / 10, 9) AS bin_hi,
           count(*) FILTER (least(9, floor(10 * (x - lo) / (hi - lo))) = bin) AS n
    FROM numbers JOIN ranges USING (variable), range(10) AS bins(bin) GROUP BY ALL
)"""

_BOXES = f"""
boxes AS (
    SELECT variable, count(*) AS n, q1, median, q3, least(min(x) FILTER (inside), q1) AS whisker_lo,
           greatest(max(x) FILTER (inside), q3) AS whisker_hi, count(*) FILTER (NOT inside) AS n_outliers,
           min(x) AS min, max(x) AS max
    FROM (SELECT *, x BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9) AS inside
          FROM numbers JOIN (SELECT variable, {_QUARTILES} FROM numbers GROUP BY variable) USING (variable))
    GROUP BY variable, q1, median, q3
)"""

PROFILE_CATALOGUE = f"""WITH {_NUMBERS}, {_CELLS},
gaps AS (
    SELECT column_name,
           CASE WHEN column_name = 'id' THEN 'id'
                WHEN column_name IN ('genres', 'original_language', 'status') THEN 'category'
                WHEN column_name IN ('overview', 'tagline', 'keywords') THEN 'text'
                WHEN column_name LIKE '%path' THEN 'image' ELSE 'number' END AS kind,
           count(*) - count(cell) AS n_missing, count(cell) AS n_present, 100 * n_missing / count(*) AS pct_missing,
           if(kind = 'category', count(DISTINCT cell), NULL) AS n_distinct
    FROM cells GROUP BY column_name
),
commonest AS (
    SELECT column_name, cell AS top_value, count(*) AS top_count
    FROM cells JOIN gaps USING (column_name) WHERE kind = 'category' AND cell IS NOT NULL GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, cell) = 1
),
statistics AS (
    SELECT variable AS column_name, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, {_QUARTILES}, max(x) AS max
    FROM numbers GROUP BY variable
)
SELECT * FROM gaps LEFT JOIN commonest USING (column_name) LEFT JOIN statistics USING (column_name)"""

PROFILE_CATALOGUE_TEXT = f"""WITH
numbers AS (
    SELECT variable, len(regexp_extract_all(coalesce(text, 'nan'), '{WORD_PATTERN}'))::DOUBLE AS x
    FROM (SELECT overview, tagline, replace(keywords, '-', ' ') AS keywords FROM movies)
    UNPIVOT INCLUDE NULLS (text FOR variable IN (overview, tagline, keywords))
), {_HISTOGRAMS}
SELECT * RENAME (variable AS column_name)
FROM (FROM histograms JOIN (SELECT variable, {_QUARTILES} FROM numbers GROUP BY variable) USING (variable))"""

PROFILE_TRAINING_COHORT = f"""WITH {COHORT_CATEGORIES_CTE},
cells AS (
    SELECT 'class' AS facet, class_name AS category, 1 AS times FROM cohort
    UNION ALL SELECT 'genre', genre, n FROM genre_counts JOIN cohort USING (row_id) WHERE split = 'train'
    UNION ALL SELECT 'language', language, flag FROM language_flags JOIN cohort USING (row_id) WHERE split = 'train'
)
SELECT facet, category, sum(times)::BIGINT AS n, n / sum(n) OVER (PARTITION BY facet) AS share
FROM cells WHERE times > 0 GROUP BY facet, category"""

PROFILE_RATINGS = f"""WITH
numbers AS (SELECT 'rating' AS variable, rating AS x FROM ratings WHERE isfinite(rating)), {_BOXES},
totals AS (
    SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
           count(*) - count(*) FILTER (isfinite(rating)) AS n_missing
    FROM ratings
)
SELECT totals.*, min, q1, median, q3, max, whisker_lo, whisker_hi, coalesce(n_outliers, 0) AS n_outliers
FROM totals LEFT JOIN boxes ON true"""

COHORT_MISSING_VALUES = f"""WITH {CATALOGUE_CTE}, {_CELLS},
members AS (
    UNPIVOT (SELECT row_id, true AS catalogue, row_id IN (SELECT row_id FROM eligible) AS segmentation,
                    row_id IN (SELECT row_id FROM cohort) AS classification FROM movies)
    ON COLUMNS(* EXCLUDE row_id) INTO NAME stage VALUE is_member
)
SELECT stage, column_name, count(*) FILTER (is_member) AS n_rows,
       count(*) FILTER (is_member AND cell IS NULL) AS n_missing
FROM cells JOIN members USING (row_id) GROUP BY ALL"""

GENRE_SHARES = """
SELECT genre, count(*) AS n, n / (SELECT count(*) FROM movies) AS share_of_rows, n / sum(n) OVER () AS share_of_elements
FROM (SELECT unnest(string_split(coalesce(genres, 'nan'), '-')) AS genre FROM movies) GROUP BY genre"""

CATEGORY_SHARES = """
SELECT column_name, category, count(*) AS n,
       (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category))::INT AS rank,
       n / sum(n) OVER (PARTITION BY column_name) AS share_of_present,
       n / (SELECT count(*) FROM movies) AS share_of_rows, 100 * n > (SELECT count(*) FROM movies) AS labelled
FROM (UNPIVOT movies ON original_language, status INTO NAME column_name VALUE category)
GROUP BY column_name, category"""

MOST_AND_LEAST_RATED_MOVIES = """
SELECT direction, (row_number() OVER (PARTITION BY direction ORDER BY sign * n, movie_id))::INT AS rank, movie_id, n
FROM (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id),
     (VALUES ('most', -1), ('least', 1)) AS directions(direction, sign)
QUALIFY rank <= 10"""

NUMERIC_HISTOGRAMS = f"WITH {_NUMBERS}, {_HISTOGRAMS} SELECT * FROM histograms"

NUMERIC_BOX_SUMMARIES = f"""WITH {_NUMBERS}, {_BOXES}
SELECT * EXCLUDE (min, max), median - 1.57 * (q3 - q1) / sqrt(n) AS notch_lo,
       median + 1.57 * (q3 - q1) / sqrt(n) AS notch_hi
FROM boxes"""

BINNED_CLASS_CROSSTAB = f"""WITH {CATALOGUE_CTE},
ranged AS (
    SELECT *, min(x) OVER (PARTITION BY variable) AS lo, max(x) OVER (PARTITION BY variable) AS hi
    FROM (UNPIVOT (SELECT class_name AS own, year::DOUBLE AS year, budget, runtime FROM cohort)
          ON year, budget, runtime INTO NAME variable VALUE x)
),
binned AS (
    SELECT *, unnest([-1, if(lo = hi, 0, greatest(0, ceil(30 * (x - lo) / (hi - lo)) - 1))::INT]) AS bin FROM ranged
)
SELECT variable, bin, class_name,
       CASE WHEN bin = 0 THEN lo - (hi - lo) / 1000 WHEN bin > 0 THEN lo + bin * (hi - lo) / 30 END AS left_edge,
       count(*) FILTER (own = class_name) AS n, n / count(*) AS share
FROM binned, (VALUES ('Buena'), ('Malo')) AS classes(class_name) GROUP BY variable, bin, class_name, lo, hi"""

CATEGORY_CLASS_CROSSTAB = f"""WITH {CATALOGUE_CTE}
SELECT coalesce(original_language, 'TOTAL') AS category, original_language IS NULL AS is_total,
       count(*) FILTER (label = 0) AS n_buena, count(*) FILTER (label = 1) AS n_malo,
       n_buena / count(*) AS share_buena, n_malo / count(*) AS share_malo
FROM cohort WHERE original_language IS NOT NULL GROUP BY ROLLUP (original_language) HAVING count(*) > 0"""

CATALOGUE_HEAD_TAIL = f"""WITH {MOVIES_CTE}
(SELECT 'head' AS side, row_id, id, vote_average, vote_count FROM cleaned_movies ORDER BY row_id LIMIT 2)
UNION ALL
(SELECT 'tail', row_id, id, vote_average, vote_count FROM cleaned_movies ORDER BY row_id DESC LIMIT 20)"""

FORMAT_CATALOGUE_NUMBERS = rf"""WITH {MOVIES_CTE}
SELECT row_id, labels[1] AS budget_text, labels[2] AS revenue_text, labels[3] AS popularity_text,
       if(regexp_full_match(title, '-?[0-9]+(\.[0-9]+)?'), labels[4], title) AS title_text
FROM (SELECT *, list_transform([budget, revenue, popularity, try_cast(title AS DOUBLE)],
                               lambda x: if(x = floor(x), format('{{:,.0f}}', x), format('{{:,.1f}}', x))) AS labels
      FROM cleaned_movies)"""
