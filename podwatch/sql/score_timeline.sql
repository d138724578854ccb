WITH events AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY tick_time) AS rn FROM score_events) WHERE rn = 1)
SELECT event_id, cluster, pod, split_part(pod, '-', 1) AS short_name, tick_time, anomaly_score,
       CASE WHEN is_anomaly THEN 1 ELSE 0 END AS predicted, 0.5::DOUBLE AS threshold
FROM events ORDER BY pod, tick_time
