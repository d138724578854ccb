SELECT pod, source_file, label, timestamp - INTERVAL 5 HOUR AS local_time, cpu_usage_rate,
       memory_working_set_bytes / 1e6 AS memory_mb
FROM labelled_runs ORDER BY pod, local_time
