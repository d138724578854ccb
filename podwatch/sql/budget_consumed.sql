WITH ticks AS (SELECT k, TIMESTAMPTZ '2026-03-02 08:00:00+00' + to_seconds(300 * k) AS tick FROM range(0, 37) r(k)),
clean AS (
  SELECT metric, labels, ts, max(value) AS value
  FROM metric_samples
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND ts > TIMESTAMPTZ '2026-03-02 08:00:00+00' - INTERVAL 300 SECOND AND ts <= TIMESTAMPTZ '2026-03-02 11:00:00+00'
    AND (metric IN ('kube_deployment_status_replicas_available', 'kube_deployment_spec_replicas') AND coalesce(labels['namespace'], '') = 'apps')
  GROUP BY metric, labels, ts
)
,
resampled AS (
  SELECT c.metric, c.labels, t.tick, arg_max(c.value, c.ts) AS value
  FROM ticks t JOIN clean c ON c.ts > t.tick - INTERVAL 300 SECOND AND c.ts <= t.tick
  GROUP BY c.metric, c.labels, t.tick
)
,
sums AS (
  SELECT coalesce(labels['cluster'], '') AS cluster, tick,
         sum(value) FILTER (WHERE metric = 'kube_deployment_status_replicas_available') AS available,
         sum(value) FILTER (WHERE metric = 'kube_deployment_spec_replicas') AS desired
  FROM resampled GROUP BY ALL
),
sli AS (
  SELECT cluster, tick, available, desired, available / nullif(desired, 0.0) AS sli
  FROM sums WHERE available IS NOT NULL AND desired IS NOT NULL
)
SELECT cluster, tick, sli, least(greatest(1.0 - sli, 0.0), 1.0) AS consumed FROM sli
