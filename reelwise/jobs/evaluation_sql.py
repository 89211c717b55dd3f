"""DuckDB SQL reference implementations of the evaluation jobs."""

from reelwise.plans.plans_sql import PREDICTIONS_CTE

_AUC = (
    "(avg(predicted) FILTER (actual = 1) + avg(1 - predicted) FILTER (actual = 0)) / 2"
)

_RUNS = f"""{PREDICTIONS_CTE},
runs AS (
    SELECT feature_set, tuning, model, {_AUC} AS auc
    FROM test_predictions GROUP BY feature_set, tuning, model, run_id HAVING auc IS NOT NULL
)"""

MAJORITY_VOTE = f"WITH {PREDICTIONS_CTE} SELECT entry_id, logistic, forest, knn, n_votes, vote FROM votes"

SPLIT_ACCURACY = f"""WITH {PREDICTIONS_CTE}
SELECT feature_set, tuning, model, count(*) FILTER (split_name = 'train') AS n_train,
       count(*) FILTER (split_name = 'test') AS n_test,
       avg((predicted = actual)::INT) FILTER (split_name = 'train') AS train_accuracy,
       avg((predicted = actual)::INT) FILTER (split_name = 'test') AS test_accuracy
FROM predictions WHERE split_name IN ('train', 'test') GROUP BY ALL"""

CONFUSION_MATRICES = f"""WITH {PREDICTIONS_CTE}
SELECT feature_set, tuning, model, class AS actual,
       count(*) FILTER (p.actual = class AND predicted = 0) AS predicted_0,
       count(*) FILTER (p.actual = class AND predicted = 1) AS predicted_1, predicted_0 + predicted_1 AS support,
       count(*) FILTER (p.actual = class AND predicted <> class) AS errors, errors / nullif(support, 0) AS error_rate,
       count(*) FILTER (predicted <> p.actual) AS total_errors
FROM test_predictions p, (VALUES (0), (1)) AS classes(class) GROUP BY feature_set, tuning, model, class"""

ROC_CURVES = """WITH
scores AS (
    SELECT *, rank() OVER ranking + (count(*) OVER (ranking RANGE CURRENT ROW) - 1) / 2 AS mid_rank
    FROM (UNPIVOT score_log ON logistic_score AS logistic, forest_score AS forest, knn_score AS knn
          INTO NAME model VALUE threshold)
    WHERE split_name = 'test' AND actual IN (0, 1) AND isfinite(threshold)
    WINDOW ranking AS (PARTITION BY feature_set, tuning, model ORDER BY threshold)
),
areas AS (
    SELECT feature_set, tuning, model, nullif(sum(actual), 0) AS ones, nullif(sum(1 - actual), 0) AS zeros,
           (sum(mid_rank * actual) - ones * (ones + 1) / 2) / (ones * zeros) AS auc
    FROM scores GROUP BY feature_set, tuning, model
)
SELECT DISTINCT feature_set, tuning, model, threshold, sum(1 - actual) OVER at_least / zeros AS fpr,
       sum(actual) OVER at_least / ones AS tpr, auc
FROM scores JOIN areas USING (feature_set, tuning, model)
WINDOW at_least AS (PARTITION BY feature_set, tuning, model ORDER BY threshold DESC)"""

BOOTSTRAP_INTERVALS = f"""WITH {_RUNS}
SELECT feature_set, tuning, model, count(*) AS n_runs, avg(auc) AS mean, stddev_samp(auc) AS std, min(auc) AS min,
       quantile_cont(auc, 0.025) AS ci_lower, quantile_cont(auc, 0.5) AS median,
       quantile_cont(auc, 0.975) AS ci_upper, max(auc) AS max
FROM runs GROUP BY ALL"""

BOOTSTRAP_AUC_HISTOGRAMS = f"""WITH {_RUNS},
ranges AS (
    SELECT feature_set, tuning, model, min(auc) - if(min(auc) = max(auc), 0.5, 0) AS lo,
           max(auc) + if(min(auc) = max(auc), 0.5, 0) AS hi
    FROM runs GROUP BY ALL
)
SELECT feature_set, tuning, model, bin::INT AS bin, round(lo + bin * (hi - lo) / 10, 9) AS bin_lo,
       round(lo + (bin + 1) * (hi - lo) / 10, 9) AS bin_hi,
       count(*) FILTER (least(9, floor(10 * (auc - lo) / (hi - lo))) = bin) AS n
FROM runs JOIN ranges USING (feature_set, tuning, model), range(10) AS bins(bin) GROUP BY ALL"""

BOOTSTRAP_AUC_BOXES = f"""WITH {_RUNS},
fenced AS (
    SELECT *, auc BETWEEN quantile_cont(auc, 0.025) OVER own - 1e-9
                      AND quantile_cont(auc, 0.975) OVER own + 1e-9 AS inside
    FROM runs WINDOW own AS (PARTITION BY feature_set, tuning, model)
)
SELECT feature_set, tuning, model, count(*) AS n_runs, quantile_cont(auc, 0.25) AS q1,
       quantile_cont(auc, 0.5) AS median, quantile_cont(auc, 0.75) AS q3,
       least(min(auc) FILTER (inside), q1) AS whisker_lo, greatest(max(auc) FILTER (inside), q3) AS whisker_hi,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY feature_set, tuning, model"""

MODEL_COMPARISON_REPORT = f"""WITH {PREDICTIONS_CTE}
FROM (SELECT feature_set, tuning, model, round(avg((predicted = actual)::INT), 5) AS accuracy,
             round(avg(actual) FILTER (predicted = 1), 5) AS "precision",
             round(avg(predicted) FILTER (actual = 1), 5) AS recall, {_AUC} AS auc
      FROM test_predictions GROUP BY ALL)
UNPIVOT INCLUDE NULLS (value FOR metric IN (accuracy, "precision", recall, auc))"""
