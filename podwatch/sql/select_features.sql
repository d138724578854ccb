SELECT source_file, timestamp, pod, cpu_usage_rate, cpu_usage_rate_rolling_mean, cpu_usage_rate_rolling_std, memory_working_set_bytes, memory_working_set_bytes_rolling_mean, memory_working_set_bytes_rolling_std, network_receive_bytes_rate, network_receive_bytes_rate_rolling_mean, network_receive_bytes_rate_rolling_std, restart_delta, restart_delta_rolling_mean FROM labelled_runs
