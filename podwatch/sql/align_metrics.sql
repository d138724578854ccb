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
  FROM usable WHERE query_kind = 'range' AND (true)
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
)
SELECT collection_id, timestamp, pod, cpu_usage_rate, memory_working_set_bytes, network_receive_bytes_rate, network_transmit_bytes_rate, pod_restarts_total, pod_ready FROM aligned
