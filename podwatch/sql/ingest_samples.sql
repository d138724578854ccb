SELECT metric, labels, labels['cluster'] AS cluster, labels['namespace'] AS namespace, labels['pod'] AS pod,
       labels['container'] AS container, ts, max(CASE WHEN NOT isnan(value) THEN value END) AS value
FROM metric_samples
WHERE metric IS NOT NULL AND labels IS NOT NULL AND ts IS NOT NULL
GROUP BY metric, labels, ts
