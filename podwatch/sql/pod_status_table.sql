WITH clean AS (
  SELECT metric, labels, ts, max(value) AS value FROM metric_samples
  WHERE value IS NOT NULL AND NOT isnan(value) AND ts > TIMESTAMPTZ '2026-03-02 10:55:00+00' AND ts <= TIMESTAMPTZ '2026-03-02 11:00:00+00' AND (metric = 'kube_pod_status_ready' AND coalesce(labels['namespace'], '') = 'apps' AND coalesce(labels['condition'], '') = 'true')
  GROUP BY metric, labels, ts
)
SELECT coalesce(labels['cluster'], '') AS cluster, coalesce(labels['pod'], '') AS Pod, coalesce(labels['namespace'], '') AS Namespace, arg_max(value, ts) AS Ready FROM clean GROUP BY metric, labels ORDER BY Pod, cluster
