"""Brute-force k-nearest neighbours classifier in DuckDB SQL, comparing every test row with every training row."""

from reelwise.plans.plans_sql import FEATURES_CTE

KNN_CLASSIFIER = f"""WITH {FEATURES_CTE},
points AS (SELECT row_id, split, label, list(scaled ORDER BY feature) AS point FROM features GROUP BY ALL),
neighbours AS (
    SELECT test.row_id, test.label, train.label AS vote, list_distance(test.point, train.point) AS distance,
           row_number() OVER (PARTITION BY test.row_id ORDER BY round(distance, 12), train.row_id) AS rank
    FROM points test, points train WHERE test.split = 'test' AND train.split = 'train' QUALIFY rank <= 50
),
shares AS (
    SELECT 'default' AS tuning, row_id, label, avg(vote) AS probability FROM neighbours WHERE rank <= 5 GROUP BY ALL
    UNION ALL
    SELECT 'tuned', row_id, label,
           coalesce(avg(vote) FILTER (distance <= 1e-6), sum(vote / distance) / sum(1 / distance))
    FROM neighbours GROUP BY ALL
)
SELECT *, (probability > 0.5)::INT AS prediction FROM shares"""
