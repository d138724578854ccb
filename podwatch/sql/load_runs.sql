SELECT source_file, timestamp, pod, cpu_usage_rate, memory_working_set_bytes, network_receive_bytes_rate, network_transmit_bytes_rate, pod_ready, restart_delta, label, collected_at FROM labelled_runs ORDER BY timestamp
