WITH panels AS (
  SELECT cluster, tick, 'ready_pods' AS panel, ready_pods AS value FROM (
WITH ticks AS (SELECT k, TIMESTAMPTZ '2026-03-02 08:00:00+00' + to_seconds(15 * k) AS tick, epoch_us(TIMESTAMPTZ '2026-03-02 08:00:00+00') + k * 15000000 AS t_us FROM range(0, 721) r(k)),
clean AS (
  SELECT metric, labels, ts, max(value) AS value
  FROM metric_samples
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND ts > TIMESTAMPTZ '2026-03-02 08:00:00+00' - INTERVAL 300 SECOND AND ts <= TIMESTAMPTZ '2026-03-02 11:00:00+00'
    AND (metric = 'kube_pod_status_ready' AND coalesce(labels['namespace'], '') = 'apps' AND coalesce(labels['condition'], '') = 'true')
  GROUP BY metric, labels, ts
)
,
resampled AS (
  SELECT c.metric, c.labels, t.tick, arg_max(c.value, c.ts) AS value
  FROM ticks t JOIN clean c ON c.ts > t.tick - INTERVAL 300 SECOND AND c.ts <= t.tick
  GROUP BY c.metric, c.labels, t.tick
)
SELECT coalesce(labels['cluster'], '') AS cluster, tick, sum(value) AS ready_pods FROM resampled GROUP BY ALL
  )
  UNION ALL
  SELECT cluster, tick, 'firing_alerts' AS panel, firing_alerts AS value FROM (
WITH ticks AS (SELECT k, TIMESTAMPTZ '2026-03-02 08:00:00+00' + to_seconds(15 * k) AS tick, epoch_us(TIMESTAMPTZ '2026-03-02 08:00:00+00') + k * 15000000 AS t_us FROM range(0, 721) r(k)),
clean AS (
  SELECT metric, labels, ts, max(value) AS value
  FROM metric_samples
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND ts > TIMESTAMPTZ '2026-03-02 08:00:00+00' - INTERVAL 300 SECOND AND ts <= TIMESTAMPTZ '2026-03-02 11:00:00+00'
    AND (metric = 'ALERTS' AND coalesce(labels['namespace'], '') = 'apps' AND coalesce(labels['alertstate'], '') = 'firing')
  GROUP BY metric, labels, ts
)
,
resampled AS (
  SELECT c.metric, c.labels, t.tick, arg_max(c.value, c.ts) AS value
  FROM ticks t JOIN clean c ON c.ts > t.tick - INTERVAL 300 SECOND AND c.ts <= t.tick
  GROUP BY c.metric, c.labels, t.tick
)
,
counts AS (SELECT coalesce(labels['cluster'], '') AS cluster, tick, sum(value) AS n FROM resampled GROUP BY ALL),
clusters AS (SELECT DISTINCT coalesce(labels['cluster'], '') AS cluster FROM metric_samples)
SELECT c.cluster, t.tick, coalesce(n.n, 0.0) AS firing_alerts
FROM clusters c CROSS JOIN ticks t LEFT JOIN counts n ON n.cluster = c.cluster AND n.tick = t.tick
  )
  UNION ALL
  SELECT cluster, tick, 'availability' AS panel, sli AS value FROM (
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
SELECT cluster, tick, available, desired, sli FROM sli
  )
  UNION ALL
  SELECT cluster, tick, 'budget_remaining' AS panel, remaining AS value FROM (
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
SELECT cluster, tick, sli, least(greatest(1.0 - (least(greatest(1.0 - sli, 0.0), 1.0)) / (1.0 - 0.995::DOUBLE), 0.0), 1.0) AS remaining FROM sli
  )
  UNION ALL
  SELECT cluster, tick, 'cpu_pressure' AS panel, cpu_pressure AS value FROM (
WITH ticks AS (SELECT k, TIMESTAMPTZ '2026-03-02 08:00:00+00' + to_seconds(15 * k) AS tick, epoch_us(TIMESTAMPTZ '2026-03-02 08:00:00+00') + k * 15000000 AS t_us FROM range(0, 721) r(k)),
clean AS (
  SELECT metric, labels, ts, max(value) AS value
  FROM metric_samples
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND ts > TIMESTAMPTZ '2026-03-02 08:00:00+00' - INTERVAL 300 SECOND AND ts <= TIMESTAMPTZ '2026-03-02 11:00:00+00'
    AND ((metric = 'container_cpu_usage_seconds_total' AND coalesce(labels['namespace'], '') = 'apps' AND coalesce(labels['container'], '') <> '') OR (metric = 'kube_pod_info' AND coalesce(labels['namespace'], '') = 'apps'))
  GROUP BY metric, labels, ts
)
,
resampled AS (
  SELECT c.metric, c.labels, t.tick, arg_max(c.value, c.ts) AS value
  FROM ticks t JOIN clean c ON c.ts > t.tick - INTERVAL 300 SECOND AND c.ts <= t.tick
  GROUP BY c.metric, c.labels, t.tick
)
,
lagged AS (
  SELECT metric, labels, value, epoch_us(ts) AS us,
         lag(value) OVER w AS prev_v, lag(epoch_us(ts)) OVER w AS prev_us
  FROM clean WHERE metric = 'container_cpu_usage_seconds_total' WINDOW w AS (PARTITION BY metric, labels ORDER BY ts)
),
win AS (
  SELECT l.*, t.k, t.t_us FROM ticks t JOIN lagged l ON l.us > t.t_us - 300000000 AND l.us <= t.t_us
),
agg AS (
  SELECT metric, labels, k, t_us, count(*) AS n, min(us) AS t_first, max(us) AS t_last,
         arg_min(value, us) AS first_v, arg_max(value, us) AS last_v,
         sum(CASE WHEN prev_v IS NOT NULL AND value < prev_v AND prev_us > t_us - 300000000 THEN prev_v ELSE 0.0 END) AS resets,
         bool_or(isinf(value)) AS has_inf
  FROM win GROUP BY metric, labels, k, t_us HAVING count(*) >= 2
),
b AS (
  SELECT *, last_v - first_v + resets AS inc, (t_last - t_first) / 1e6 AS span,
         (t_first - (t_us - 300000000)) / 1e6 AS head0, (t_us - t_last) / 1e6 AS tail0
  FROM agg
),
c AS (SELECT *, span / (n - 1) AS gap FROM b),
d AS (
  SELECT *, CASE WHEN head0 >= gap * 1.1::DOUBLE THEN gap / 2 ELSE head0 END AS head1,
         CASE WHEN tail0 >= gap * 1.1::DOUBLE THEN gap / 2 ELSE tail0 END AS tail
  FROM c
),
e AS (SELECT *, CASE WHEN inc > 0 AND first_v >= 0 THEN least(head1, span * first_v / inc) ELSE head1 END AS head FROM d),
rates AS (
  SELECT metric, labels, make_timestamptz(t_us) AS tick,
         CASE WHEN has_inf THEN NULL ELSE inc * (span + head + tail) / span / 300.0::DOUBLE END AS rate
  FROM e
)
,
cpu AS (SELECT coalesce(labels['cluster'], '') AS cluster, tick, sum(rate) AS cpu_rate_sum FROM rates GROUP BY ALL),
pods AS (SELECT coalesce(labels['cluster'], '') AS cluster, tick, count(*) AS pod_count FROM resampled WHERE metric = 'kube_pod_info' GROUP BY ALL)
SELECT cpu.cluster, cpu.tick, cpu_rate_sum, pod_count, cpu_rate_sum / pod_count AS cpu_pressure
FROM cpu JOIN pods ON cpu.cluster = pods.cluster AND cpu.tick = pods.tick
  )
  UNION ALL
  SELECT cluster, tick, 'budget_used' AS panel, used AS value FROM (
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
SELECT cluster, tick, sli, least(greatest(1.0 - (least(greatest(1.0 - (least(greatest(1.0 - sli, 0.0), 1.0)) / (1.0 - 0.995::DOUBLE), 0.0), 1.0)), 0.0), 1.0) AS used FROM sli
  )
),
last AS (
  SELECT cluster, panel, max(tick) AS tick, arg_max(value, tick) AS value
  FROM panels
  WHERE tick > TIMESTAMPTZ '2026-03-02 10:00:00+00' AND tick <= TIMESTAMPTZ '2026-03-02 11:00:00+00' AND value IS NOT NULL
  GROUP BY cluster, panel
)
SELECT cluster, panel, tick, value, CASE WHEN panel = 'ready_pods' THEN CASE WHEN value >= 5::DOUBLE THEN 'green' WHEN value >= 3::DOUBLE THEN 'yellow' ELSE 'red' END WHEN panel = 'firing_alerts' THEN CASE WHEN value >= 3::DOUBLE THEN 'red' WHEN value >= 1::DOUBLE THEN 'yellow' ELSE 'green' END WHEN panel = 'availability' THEN CASE WHEN value >= 0.99::DOUBLE THEN 'green' WHEN value >= 0.95::DOUBLE THEN 'yellow' ELSE 'red' END WHEN panel = 'budget_remaining' THEN CASE WHEN value >= 0.5::DOUBLE THEN 'green' WHEN value >= 0.2::DOUBLE THEN 'yellow' ELSE 'red' END WHEN panel = 'cpu_pressure' THEN CASE WHEN value >= 0.7::DOUBLE THEN 'red' WHEN value >= 0.3::DOUBLE THEN 'yellow' ELSE 'green' END WHEN panel = 'budget_used' THEN CASE WHEN value >= 0.8::DOUBLE THEN 'red' WHEN value >= 0.5::DOUBLE THEN 'yellow' ELSE 'green' END END AS band
FROM last
