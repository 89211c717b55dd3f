"""DuckDB SQL equivalent of the stability report, computed from the `bootstrap_scores` table that the job writes."""

STABILITY_REPORT = """
SELECT model, count(*)::INT AS n_replicates, sum(n_out_of_bag)::BIGINT AS n_scored, count(auc)::INT AS n_aucs,
       avg(auc) AS mean, stddev_samp(auc) AS std, min(auc) AS min, quantile_cont(auc, 0.025) AS ci_lower,
       quantile_cont(auc, 0.5) AS median, quantile_cont(auc, 0.975) AS ci_upper, max(auc) AS max
FROM bootstrap_scores GROUP BY model"""
