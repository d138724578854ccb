WITH parsed AS (
  SELECT response_id, collection_id, caller, query_name, query_kind, http_status, eval_end, requested_at,
         try_cast(body AS JSON) AS j
  FROM range_responses
),
usable AS (SELECT * FROM parsed WHERE http_status = 200 AND json_extract_string(j, '$.status') = 'success'),
series AS (
  SELECT response_id, collection_id, query_name,
         unnest(from_json(json_extract(j, '$.data.result'),
                          '[{"metric":"MAP(VARCHAR, VARCHAR)","values":"VARCHAR[][]"}]')) AS s
  FROM usable WHERE query_kind = 'range' AND (caller = 'collector')
),
points AS (
  SELECT response_id, collection_id, query_name, coalesce(s.metric['pod'], 'unknown') AS pod,
         unnest(s."values") AS pt
  FROM series
),
decoded AS (
  SELECT response_id, collection_id, query_name, pod,
         make_timestamptz(CAST(round(try_cast(pt[1] AS DOUBLE) * 1000) AS BIGINT) * 1000) AS timestamp,
         CASE WHEN isnan(try_cast(pt[2] AS DOUBLE)) THEN NULL ELSE try_cast(pt[2] AS DOUBLE) END AS value
  FROM points
),
aligned AS (
  SELECT collection_id, timestamp, pod,
         max(value) FILTER (WHERE query_name = 'cpu_usage_rate') AS cpu_usage_rate,
         max(value) FILTER (WHERE query_name = 'memory_working_set_bytes') AS memory_working_set_bytes,
         max(value) FILTER (WHERE query_name = 'network_receive_bytes_rate') AS network_receive_bytes_rate,
         max(value) FILTER (WHERE query_name = 'network_transmit_bytes_rate') AS network_transmit_bytes_rate,
         max(value) FILTER (WHERE query_name = 'pod_restarts_total') AS pod_restarts_total,
         max(value) FILTER (WHERE query_name = 'pod_ready') AS pod_ready
  FROM decoded WHERE query_name IN ('cpu_usage_rate', 'memory_working_set_bytes', 'network_receive_bytes_rate', 'network_transmit_bytes_rate', 'pod_restarts_total', 'pod_ready')
  GROUP BY collection_id, timestamp, pod
),
filled AS (
  SELECT collection_id, timestamp, pod,
         last_value(cpu_usage_rate IGNORE NULLS) OVER w AS cpu_usage_rate,
         last_value(memory_working_set_bytes IGNORE NULLS) OVER w AS memory_working_set_bytes,
         last_value(network_receive_bytes_rate IGNORE NULLS) OVER w AS network_receive_bytes_rate,
         last_value(network_transmit_bytes_rate IGNORE NULLS) OVER w AS network_transmit_bytes_rate,
         last_value(pod_restarts_total IGNORE NULLS) OVER w AS pod_restarts_total,
         last_value(pod_ready IGNORE NULLS) OVER w AS pod_ready
  FROM aligned
  WINDOW w AS (PARTITION BY collection_id, pod ORDER BY timestamp ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
delta AS (
  SELECT collection_id, timestamp, pod, cpu_usage_rate, memory_working_set_bytes, network_receive_bytes_rate,
         network_transmit_bytes_rate, pod_ready, CASE WHEN NOT has_restarts THEN NULL ELSE CASE WHEN d IS NULL OR isnan(d) OR d < 0 THEN 0.0 ELSE d END END AS restart_delta
  FROM (
    SELECT f.*, pod_restarts_total - lag(pod_restarts_total) OVER (PARTITION BY collection_id, pod ORDER BY timestamp) AS d,
           bool_or(pod_restarts_total IS NOT NULL) OVER (PARTITION BY collection_id) AS has_restarts
    FROM filled f
  )
),
has AS (
  SELECT collection_id,
         bool_or(cpu_usage_rate IS NOT NULL) AS h_cpu_usage_rate,
         bool_or(memory_working_set_bytes IS NOT NULL) AS h_memory_working_set_bytes,
         bool_or(network_receive_bytes_rate IS NOT NULL) AS h_network_receive_bytes_rate,
         bool_or(network_transmit_bytes_rate IS NOT NULL) AS h_network_transmit_bytes_rate,
         bool_or(pod_ready IS NOT NULL) AS h_pod_ready,
         bool_or(restart_delta IS NOT NULL) AS h_restart_delta
  FROM delta GROUP BY collection_id
),
complete AS (
  SELECT d.* FROM delta d JOIN has h ON h.collection_id = d.collection_id
  WHERE (d.cpu_usage_rate IS NOT NULL OR NOT h.h_cpu_usage_rate)
    AND (d.memory_working_set_bytes IS NOT NULL OR NOT h.h_memory_working_set_bytes)
    AND (d.network_receive_bytes_rate IS NOT NULL OR NOT h.h_network_receive_bytes_rate)
    AND (d.network_transmit_bytes_rate IS NOT NULL OR NOT h.h_network_transmit_bytes_rate)
    AND (d.pod_ready IS NOT NULL OR NOT h.h_pod_ready)
    AND (d.restart_delta IS NOT NULL OR NOT h.h_restart_delta)
),
feats AS (
  SELECT collection_id, timestamp, pod, cpu_usage_rate, memory_working_set_bytes, network_receive_bytes_rate, network_transmit_bytes_rate, pod_ready, restart_delta,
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
  WINDOW w AS (PARTITION BY collection_id, pod ORDER BY timestamp ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
stamp AS (SELECT collection_id, max(requested_at) AS collected_at FROM range_responses GROUP BY collection_id)
SELECT f.collection_id, f.timestamp, f.pod, f.cpu_usage_rate, f.memory_working_set_bytes, f.network_receive_bytes_rate, f.network_transmit_bytes_rate, f.pod_ready, f.restart_delta, cpu_usage_rate_rolling_mean, cpu_usage_rate_rolling_std, memory_working_set_bytes_rolling_mean, memory_working_set_bytes_rolling_std, network_receive_bytes_rate_rolling_mean, network_receive_bytes_rate_rolling_std, network_transmit_bytes_rate_rolling_mean, network_transmit_bytes_rate_rolling_std, pod_ready_rolling_mean, pod_ready_rolling_std, restart_delta_rolling_mean, restart_delta_rolling_std, 'normal' AS label, s.collected_at
FROM feats f LEFT JOIN stamp s ON s.collection_id = f.collection_id
