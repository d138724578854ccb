SELECT metric, labels, ts, value FROM metric_samples WHERE metric = 'container_cpu_usage_seconds_total' AND coalesce(labels['namespace'], '') = 'apps' AND coalesce(labels['container'], '') <> ''
