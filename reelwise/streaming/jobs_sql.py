"""DuckDB reference queries for the expected results of the streaming aggregations once all input is processed."""

from reelwise.plans.plans_sql import PREDICTIONS_CTE

MONTHLY_RATING_DISTRIBUTION = """
SELECT date_trunc('month', rated_at)::DATE AS month_start, rating, count(*) AS n,
       n / sum(n) OVER (PARTITION BY month_start) AS share
FROM ratings WHERE isfinite(rating) GROUP BY month_start, rating"""

RUN_METRICS = f"""WITH {PREDICTIONS_CTE}
SELECT run_id, model, count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
       count(*) FILTER (actual = 0 AND predicted = 1) AS fp, count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
       count(*) FILTER (actual = 0 AND predicted = 0) AS tn, (tp + tn) / count(*) AS accuracy
FROM test_predictions GROUP BY run_id, model"""
