WITH normal AS (SELECT * FROM labelled_runs WHERE label = 'normal' AND cpu_usage_rate IS NOT NULL AND NOT isnan(cpu_usage_rate) AND NOT isinf(cpu_usage_rate) AND cpu_usage_rate_rolling_mean IS NOT NULL AND NOT isnan(cpu_usage_rate_rolling_mean) AND NOT isinf(cpu_usage_rate_rolling_mean) AND cpu_usage_rate_rolling_std IS NOT NULL AND NOT isnan(cpu_usage_rate_rolling_std) AND NOT isinf(cpu_usage_rate_rolling_std) AND memory_working_set_bytes IS NOT NULL AND NOT isnan(memory_working_set_bytes) AND NOT isinf(memory_working_set_bytes) AND memory_working_set_bytes_rolling_mean IS NOT NULL AND NOT isnan(memory_working_set_bytes_rolling_mean) AND NOT isinf(memory_working_set_bytes_rolling_mean) AND memory_working_set_bytes_rolling_std IS NOT NULL AND NOT isnan(memory_working_set_bytes_rolling_std) AND NOT isinf(memory_working_set_bytes_rolling_std) AND network_receive_bytes_rate IS NOT NULL AND NOT isnan(network_receive_bytes_rate) AND NOT isinf(network_receive_bytes_rate) AND network_receive_bytes_rate_rolling_mean IS NOT NULL AND NOT isnan(network_receive_bytes_rate_rolling_mean) AND NOT isinf(network_receive_bytes_rate_rolling_mean) AND network_receive_bytes_rate_rolling_std IS NOT NULL AND NOT isnan(network_receive_bytes_rate_rolling_std) AND NOT isinf(network_receive_bytes_rate_rolling_std) AND restart_delta IS NOT NULL AND NOT isnan(restart_delta) AND NOT isinf(restart_delta) AND restart_delta_rolling_mean IS NOT NULL AND NOT isnan(restart_delta_rolling_mean) AND NOT isinf(restart_delta_rolling_mean)),
fit AS (
SELECT 'cpu_usage_rate' AS feature, 1 AS position, quantile_cont(cpu_usage_rate, 0.25) AS q1, quantile_cont(cpu_usage_rate, 0.5) AS median, quantile_cont(cpu_usage_rate, 0.75) AS q3 FROM normal HAVING count(*) > 0
UNION ALL
SELECT 'cpu_usage_rate_rolling_mean' AS feature, 2 AS position, quantile_cont(cpu_usage_rate_rolling_mean, 0.25) AS q1, quantile_cont(cpu_usage_rate_rolling_mean, 0.5) AS median, quantile_cont(cpu_usage_rate_rolling_mean, 0.75) AS q3 FROM normal HAVING count(*) > 0
UNION ALL
SELECT 'cpu_usage_rate_rolling_std' AS feature, 3 AS position, quantile_cont(cpu_usage_rate_rolling_std, 0.25) AS q1, quantile_cont(cpu_usage_rate_rolling_std, 0.5) AS median, quantile_cont(cpu_usage_rate_rolling_std, 0.75) AS q3 FROM normal HAVING count(*) > 0
UNION ALL
SELECT 'memory_working_set_bytes' AS feature, 4 AS position, quantile_cont(memory_working_set_bytes, 0.25) AS q1, quantile_cont(memory_working_set_bytes, 0.5) AS median, quantile_cont(memory_working_set_bytes, 0.75) AS q3 FROM normal HAVING count(*) > 0
UNION ALL
SELECT 'memory_working_set_bytes_rolling_mean' AS feature, 5 AS position, quantile_cont(memory_working_set_bytes_rolling_mean, 0.25) AS q1, quantile_cont(memory_working_set_bytes_rolling_mean, 0.5) AS median, quantile_cont(memory_working_set_bytes_rolling_mean, 0.75) AS q3 FROM normal HAVING count(*) > 0
UNION ALL
SELECT 'memory_working_set_bytes_rolling_std' AS feature, 6 AS position, quantile_cont(memory_working_set_bytes_rolling_std, 0.25) AS q1, quantile_cont(memory_working_set_bytes_rolling_std, 0.5) AS median, quantile_cont(memory_working_set_bytes_rolling_std, 0.75) AS q3 FROM normal HAVING count(*) > 0
UNION ALL
SELECT 'network_receive_bytes_rate' AS feature, 7 AS position, quantile_cont(network_receive_bytes_rate, 0.25) AS q1, quantile_cont(network_receive_bytes_rate, 0.5) AS median, quantile_cont(network_receive_bytes_rate, 0.75) AS q3 FROM normal HAVING count(*) > 0
UNION ALL
SELECT 'network_receive_bytes_rate_rolling_mean' AS feature, 8 AS position, quantile_cont(network_receive_bytes_rate_rolling_mean, 0.25) AS q1, quantile_cont(network_receive_bytes_rate_rolling_mean, 0.5) AS median, quantile_cont(network_receive_bytes_rate_rolling_mean, 0.75) AS q3 FROM normal HAVING count(*) > 0
UNION ALL
SELECT 'network_receive_bytes_rate_rolling_std' AS feature, 9 AS position, quantile_cont(network_receive_bytes_rate_rolling_std, 0.25) AS q1, quantile_cont(network_receive_bytes_rate_rolling_std, 0.5) AS median, quantile_cont(network_receive_bytes_rate_rolling_std, 0.75) AS q3 FROM normal HAVING count(*) > 0
UNION ALL
SELECT 'restart_delta' AS feature, 10 AS position, quantile_cont(restart_delta, 0.25) AS q1, quantile_cont(restart_delta, 0.5) AS median, quantile_cont(restart_delta, 0.75) AS q3 FROM normal HAVING count(*) > 0
UNION ALL
SELECT 'restart_delta_rolling_mean' AS feature, 11 AS position, quantile_cont(restart_delta_rolling_mean, 0.25) AS q1, quantile_cont(restart_delta_rolling_mean, 0.5) AS median, quantile_cont(restart_delta_rolling_mean, 0.75) AS q3 FROM normal HAVING count(*) > 0
),
scaler AS (SELECT feature, position, q1, median, q3, q3 - q1 AS iqr, CASE WHEN q3 - q1 = 0 THEN 1.0 ELSE q3 - q1 END AS scale FROM fit)
SELECT feature, position, q1, median, q3, iqr, scale FROM scaler
