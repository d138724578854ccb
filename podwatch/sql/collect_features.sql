WITH ticks AS (SELECT k, TIMESTAMPTZ '2026-03-02 08:00:00+00' + to_seconds(15 * k) AS tick, epoch_us(TIMESTAMPTZ '2026-03-02 08:00:00+00') + k * 15000000 AS t_us FROM range(0, 721) r(k)),
clean AS (
  SELECT metric, labels, ts, max(value) AS value
  FROM metric_samples
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND ts > TIMESTAMPTZ '2026-03-02 08:00:00+00' - INTERVAL 300 SECOND AND ts <= TIMESTAMPTZ '2026-03-02 11:00:00+00'
    AND ((metric = 'container_cpu_usage_seconds_total' AND coalesce(labels['namespace'], '') = 'apps' AND coalesce(labels['container'], '') <> '') OR (metric = 'container_memory_working_set_bytes' AND coalesce(labels['namespace'], '') = 'apps' AND coalesce(labels['container'], '') <> '') OR (metric = 'container_network_receive_bytes_total' AND coalesce(labels['namespace'], '') = 'apps') OR (metric = 'container_network_transmit_bytes_total' AND coalesce(labels['namespace'], '') = 'apps') OR (metric = 'kube_pod_container_status_restarts_total' AND coalesce(labels['namespace'], '') = 'apps') OR (metric = 'kube_pod_status_ready' AND coalesce(labels['namespace'], '') = 'apps' AND coalesce(labels['condition'], '') = 'true'))
  GROUP BY metric, labels, ts
),
resampled AS (
  SELECT c.metric, c.labels, t.tick, arg_max(c.value, c.ts) AS value
  FROM ticks t JOIN clean c ON c.ts > t.tick - INTERVAL 300 SECOND AND c.ts <= t.tick
  WHERE c.metric NOT IN ('container_cpu_usage_seconds_total', 'container_network_receive_bytes_total', 'container_network_transmit_bytes_total')
  GROUP BY c.metric, c.labels, t.tick
),
lagged AS (
  SELECT metric, labels, value, epoch_us(ts) AS us,
         lag(value) OVER w AS prev_v, lag(epoch_us(ts)) OVER w AS prev_us
  FROM clean WHERE metric IN ('container_cpu_usage_seconds_total', 'container_network_receive_bytes_total', 'container_network_transmit_bytes_total') WINDOW w AS (PARTITION BY metric, labels ORDER BY ts)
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
),
vals AS (
  SELECT 'cpu_usage_rate' AS name, labels, tick, rate AS value FROM rates WHERE metric = 'container_cpu_usage_seconds_total' AND coalesce(labels['namespace'], '') = 'apps' AND coalesce(labels['container'], '') <> ''
  UNION ALL SELECT 'network_receive_bytes_rate' AS name, labels, tick, rate AS value FROM rates WHERE metric = 'container_network_receive_bytes_total' AND coalesce(labels['namespace'], '') = 'apps'
  UNION ALL SELECT 'network_transmit_bytes_rate' AS name, labels, tick, rate AS value FROM rates WHERE metric = 'container_network_transmit_bytes_total' AND coalesce(labels['namespace'], '') = 'apps'
  UNION ALL SELECT 'memory_working_set_bytes' AS name, labels, tick, value FROM resampled WHERE metric = 'container_memory_working_set_bytes' AND coalesce(labels['namespace'], '') = 'apps' AND coalesce(labels['container'], '') <> ''
  UNION ALL SELECT 'pod_restarts_total' AS name, labels, tick, value FROM resampled WHERE metric = 'kube_pod_container_status_restarts_total' AND coalesce(labels['namespace'], '') = 'apps'
  UNION ALL SELECT 'pod_ready' AS name, labels, tick, value FROM resampled WHERE metric = 'kube_pod_status_ready' AND coalesce(labels['namespace'], '') = 'apps' AND coalesce(labels['condition'], '') = 'true'
),
aligned AS (
  SELECT coalesce(labels['cluster'], '') AS cluster, coalesce(labels['pod'], '') AS pod, tick AS timestamp,
         sum(value) FILTER (WHERE name = 'cpu_usage_rate') AS cpu_usage_rate,
         sum(value) FILTER (WHERE name = 'memory_working_set_bytes') AS memory_working_set_bytes,
         sum(value) FILTER (WHERE name = 'network_receive_bytes_rate') AS network_receive_bytes_rate,
         sum(value) FILTER (WHERE name = 'network_transmit_bytes_rate') AS network_transmit_bytes_rate,
         sum(value) FILTER (WHERE name = 'pod_restarts_total') AS pod_restarts_total,
         sum(value) FILTER (WHERE name = 'pod_ready') AS pod_ready
  FROM vals GROUP BY ALL
),
filled AS (
  SELECT cluster, timestamp, pod,
         last_value(cpu_usage_rate IGNORE NULLS) OVER w AS cpu_usage_rate,
         last_value(memory_working_set_bytes IGNORE NULLS) OVER w AS memory_working_set_bytes,
         last_value(network_receive_bytes_rate IGNORE NULLS) OVER w AS network_receive_bytes_rate,
         last_value(network_transmit_bytes_rate IGNORE NULLS) OVER w AS network_transmit_bytes_rate,
         last_value(pod_restarts_total IGNORE NULLS) OVER w AS pod_restarts_total,
         last_value(pod_ready IGNORE NULLS) OVER w AS pod_ready
  FROM aligned
  WINDOW w AS (PARTITION BY cluster, pod ORDER BY timestamp ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
delta AS (
  SELECT cluster, timestamp, pod, cpu_usage_rate, memory_working_set_bytes, network_receive_bytes_rate,
         network_transmit_bytes_rate, pod_ready, CASE WHEN NOT has_restarts THEN NULL ELSE CASE WHEN d IS NULL OR isnan(d) OR d < 0 THEN 0.0 ELSE d END END AS restart_delta
  FROM (
    SELECT f.*, pod_restarts_total - lag(pod_restarts_total) OVER (PARTITION BY cluster, pod ORDER BY timestamp) AS d,
           bool_or(pod_restarts_total IS NOT NULL) OVER (PARTITION BY cluster) AS has_restarts
    FROM filled f
  )
),
has AS (
  SELECT cluster,
         bool_or(cpu_usage_rate IS NOT NULL) AS h_cpu_usage_rate,
         bool_or(memory_working_set_bytes IS NOT NULL) AS h_memory_working_set_bytes,
         bool_or(network_receive_bytes_rate IS NOT NULL) AS h_network_receive_bytes_rate,
         bool_or(network_transmit_bytes_rate IS NOT NULL) AS h_network_transmit_bytes_rate,
         bool_or(pod_ready IS NOT NULL) AS h_pod_ready,
         bool_or(restart_delta IS NOT NULL) AS h_restart_delta
  FROM delta GROUP BY cluster
),
complete AS (
  SELECT d.* FROM delta d JOIN has h ON h.cluster = d.cluster
  WHERE (d.cpu_usage_rate IS NOT NULL OR NOT h.h_cpu_usage_rate)
    AND (d.memory_working_set_bytes IS NOT NULL OR NOT h.h_memory_working_set_bytes)
    AND (d.network_receive_bytes_rate IS NOT NULL OR NOT h.h_network_receive_bytes_rate)
    AND (d.network_transmit_bytes_rate IS NOT NULL OR NOT h.h_network_transmit_bytes_rate)
    AND (d.pod_ready IS NOT NULL OR NOT h.h_pod_ready)
    AND (d.restart_delta IS NOT NULL OR NOT h.h_restart_delta)
),
feats AS (
  SELECT cluster, timestamp, pod, cpu_usage_rate, memory_working_set_bytes, network_receive_bytes_rate, network_transmit_bytes_rate, pod_ready, restart_delta,
       CASE WHEN isnan(avg(cpu_usage_rate) OVER w) THEN NULL ELSE avg(cpu_usage_rate) OVER w END AS cpu_usage_rate_rolling_mean,
       CASE WHEN count(cpu_usage_rate) OVER w = 0 THEN NULL WHEN bool_or(isinf(cpu_usage_rate)) OVER w THEN NULL WHEN count(cpu_usage_rate) OVER w = 1 THEN 0.0 ELSE stddev_samp(cpu_usage_rate) OVER w END AS cpu_usage_rate_rolling_std,
       CASE WHEN isnan(avg(memory_working_set_bytes) OVER w) THEN NULL ELSE avg(memory_working_set_bytes) OVER w END AS memory_working_set_bytes_rolling_mean,
       CASE WHEN count(memory_working_set_bytes) OVER w = 0 THEN NULL WHEN bool_or(isinf(memory_working_set_bytes)) OVER w THEN NULL WHEN count(memory_working_set_bytes) OVER w = 1 THEN 0.0 ELSE stddev_samp(memory_working_set_bytes) OVER w END AS memory_working_set_bytes_rolling_std,
       CASE WHEN isnan(avg(network_receive_bytes_rate) OVER w) THEN NULL ELSE avg(network_receive_bytes_rate) OVER w END AS network_receive_bytes_rate_rolling_mean,
       CASE WHEN count(network_receive_bytes_rate) OVER w = 0 THEN NULL WHEN bool_or(isinf(network_receive_bytes_rate)) OVER w THEN NULL WHEN count(network_receive_bytes_rate) OVER w = 1 THEN 0.0 ELSE stddev_samp(network_receive_bytes_rate) OVER w END AS network_receive_bytes_rate_rolling_std,
       CASE WHEN isnan(avg(network_transmit_bytes_rate) OVER w) THEN NULL ELSE avg(network_transmit_bytes_rate) OVER w END AS network_transmit_bytes_rate_rolling_mean,
       CASE WHEN count(network_transmit_bytes_rate) OVER w = 0 THEN NULL WHEN bool_or(isinf(network_transmit_bytes_rate)) OVER w THEN NULL WHEN count(network_transmit_bytes_rate) OVER w = 1 THEN 0.0 ELSE stddev_samp(network_transmit_bytes_rate) OVER w END AS network_transmit_bytes_rate_rolling_std,
       CASE WHEN isnan(avg(pod_ready) OVER w) THEN NULL ELSE avg(pod_ready) OVER w END AS pod_ready_rolling_mean,
       CASE WHEN count(pod_ready) OVER w = 0 THEN NULL WHEN bool_or(isinf(pod_ready)) OVER w THEN NULL WHEN count(pod_ready) OVER w = 1 THEN 0.0 ELSE stddev_samp(pod_ready) OVER w END AS pod_ready_rolling_std,
       CASE WHEN isnan(avg(restart_delta) OVER w) THEN NULL ELSE avg(restart_delta) OVER w END AS restart_delta_rolling_mean,
       CASE WHEN count(restart_delta) OVER w = 0 THEN NULL WHEN bool_or(isinf(restart_delta)) OVER w THEN NULL WHEN count(restart_delta) OVER w = 1 THEN 0.0 ELSE stddev_samp(restart_delta) OVER w END AS restart_delta_rolling_std
  FROM complete
  WINDOW w AS (PARTITION BY cluster, pod ORDER BY timestamp ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT cluster, timestamp, pod, cpu_usage_rate, memory_working_set_bytes, network_receive_bytes_rate, network_transmit_bytes_rate, pod_ready, restart_delta, cpu_usage_rate_rolling_mean, cpu_usage_rate_rolling_std, memory_working_set_bytes_rolling_mean, memory_working_set_bytes_rolling_std, network_receive_bytes_rate_rolling_mean, network_receive_bytes_rate_rolling_std, network_transmit_bytes_rate_rolling_mean, network_transmit_bytes_rate_rolling_std, pod_ready_rolling_mean, pod_ready_rolling_std, restart_delta_rolling_mean, restart_delta_rolling_std, 'normal' AS label FROM feats
