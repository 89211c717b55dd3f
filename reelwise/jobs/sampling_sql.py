"""DuckDB SQL equivalents of the training cohort and stratified fold jobs."""

from reelwise.plans.plans_sql import CATALOGUE_CTE

TRAINING_COHORT = f"""WITH {CATALOGUE_CTE}
SELECT row_id, id, genres, original_language, overview, year, month, budget, runtime, tagline, keywords,
       class_name, label, split
FROM cohort"""

STRATIFIED_FOLDS = f"""WITH {CATALOGUE_CTE}
SELECT row_id, label, ((row_number() OVER (PARTITION BY label ORDER BY row_id) - 1) % 3)::INT AS fold
FROM cohort WHERE split = 'train'"""
