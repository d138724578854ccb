WITH long AS (
  UNPIVOT (SELECT label, cpu_usage_rate, memory_working_set_bytes, network_receive_bytes_rate, network_transmit_bytes_rate, restart_delta, cpu_usage_rate_rolling_mean, cpu_usage_rate_rolling_std, memory_working_set_bytes_rolling_mean, memory_working_set_bytes_rolling_std, network_receive_bytes_rate_rolling_mean, network_receive_bytes_rate_rolling_std, network_transmit_bytes_rate_rolling_mean, network_transmit_bytes_rate_rolling_std, pod_ready_rolling_mean, pod_ready_rolling_std, restart_delta_rolling_mean, restart_delta_rolling_std FROM labelled_runs) ON cpu_usage_rate, memory_working_set_bytes, network_receive_bytes_rate, network_transmit_bytes_rate, restart_delta, cpu_usage_rate_rolling_mean, cpu_usage_rate_rolling_std, memory_working_set_bytes_rolling_mean, memory_working_set_bytes_rolling_std, network_receive_bytes_rate_rolling_mean, network_receive_bytes_rate_rolling_std, network_transmit_bytes_rate_rolling_mean, network_transmit_bytes_rate_rolling_std, pod_ready_rolling_mean, pod_ready_rolling_std, restart_delta_rolling_mean, restart_delta_rolling_std INTO NAME feature VALUE value
),
all_pairs AS (
  SELECT DISTINCT l.label, f.feature FROM (SELECT DISTINCT label FROM labelled_runs) l
  CROSS JOIN (SELECT unnest(['cpu_usage_rate', 'memory_working_set_bytes', 'network_receive_bytes_rate', 'network_transmit_bytes_rate', 'restart_delta', 'cpu_usage_rate_rolling_mean', 'cpu_usage_rate_rolling_std', 'memory_working_set_bytes_rolling_mean', 'memory_working_set_bytes_rolling_std', 'network_receive_bytes_rate_rolling_mean', 'network_receive_bytes_rate_rolling_std', 'network_transmit_bytes_rate_rolling_mean', 'network_transmit_bytes_rate_rolling_std', 'pod_ready_rolling_mean', 'pod_ready_rolling_std', 'restart_delta_rolling_mean', 'restart_delta_rolling_std']) AS feature) f
),
stats AS (
  SELECT label, feature, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
  FROM (SELECT label, feature, CASE WHEN value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value) THEN value END AS v FROM long)
  GROUP BY label, feature
)
SELECT a.label, a.feature, CAST(coalesce(s.count, 0) AS BIGINT) AS count, round_even(s.mean, 4) AS mean,
       round_even(s.std, 4) AS std, round_even(s.min, 4) AS min, round_even(s.q25, 4) AS q25,
       round_even(s.q50, 4) AS q50, round_even(s.q75, 4) AS q75, round_even(s.max, 4) AS max
FROM all_pairs a LEFT JOIN stats s ON s.label IS NOT DISTINCT FROM a.label AND s.feature = a.feature
