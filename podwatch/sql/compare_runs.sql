SELECT run_id, experiment, n_estimators, contamination, max_features, precision, recall, f1_score, roc_auc,
       CAST(rank AS INTEGER) AS rank, rank = 1 AS is_best
FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY f1_score DESC, precision DESC NULLS LAST, run_id) AS rank
  FROM experiment_runs WHERE status = 'FINISHED' AND f1_score IS NOT NULL
)
