"""DuckDB SQL equivalents of the segmentation jobs that can be expressed in SQL."""

from reelwise.plans.plans_sql import INDICATORS_CTE, SEGMENTS_CTE

USER_SEGMENTS = f"WITH {SEGMENTS_CTE} SELECT * FROM segments"

ASSIGN_NEW_PROFILES = f"""WITH {SEGMENTS_CTE},
requests AS (SELECT DISTINCT * EXCLUDE submitted_at REPLACE (n::DOUBLE AS n) FROM profile_requests),
placed AS (
    SELECT request_id, segment_id, sqrt(sum(((x - centre) / span) ^ 2)) AS distance
    FROM (UNPIVOT requests ON COLUMNS(* EXCLUDE request_id) INTO NAME variable VALUE x)
    JOIN centre_values USING (variable) WHERE isfinite(x)
    GROUP BY request_id, segment_id HAVING count(*) = 5
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance, segment_id) = 1
)
SELECT request_id, segment_id, distance FROM requests LEFT JOIN placed USING (request_id)"""

SEGMENT_PROFILES = f"""WITH {SEGMENTS_CTE}, {INDICATORS_CTE},
all_values AS (
    FROM user_values
    UNION ALL
    SELECT user_id, indicator || '_sum', sum(liked * n)::DOUBLE FROM matches JOIN indicators USING (row_id) GROUP BY ALL
)
SELECT segment_id, variable, count(*) AS n_users, n_users / (SELECT count(*) FROM profiles) AS user_share,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM all_values JOIN segments USING (user_id) GROUP BY segment_id, variable"""

SEGMENT_SILHOUETTES = f"""WITH {SEGMENTS_CTE},
points AS (
    SELECT user_id, segment_id, list(x / span ORDER BY variable) AS point
    FROM user_values JOIN segments USING (user_id) JOIN centre_values USING (segment_id, variable) GROUP BY ALL
),
mean_distances AS (
    SELECT own.user_id, own.segment_id, other.segment_id AS towards, avg(list_distance(own.point, other.point)) AS mean
    FROM points own JOIN points other ON own.user_id <> other.user_id GROUP BY ALL
),
sides AS (
    SELECT user_id, min(mean) FILTER (towards = segment_id) AS a, min(mean) FILTER (towards <> segment_id) AS b
    FROM mean_distances GROUP BY user_id
)
SELECT user_id, segment_id, if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette,
       avg(silhouette) OVER () AS overall
FROM segments LEFT JOIN sides USING (user_id)"""
