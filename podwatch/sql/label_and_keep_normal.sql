SELECT source_file, timestamp, pod, label, y, cpu_usage_rate, cpu_usage_rate_rolling_mean, cpu_usage_rate_rolling_std, memory_working_set_bytes, memory_working_set_bytes_rolling_mean, memory_working_set_bytes_rolling_std, network_receive_bytes_rate, network_receive_bytes_rate_rolling_mean, network_receive_bytes_rate_rolling_std, restart_delta, restart_delta_rolling_mean
FROM (SELECT *, CASE WHEN label = 'anomaly' THEN 1 ELSE 0 END AS y FROM labelled_runs)
WHERE y = 0
