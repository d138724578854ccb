WITH events AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY tick_time) AS rn FROM score_events) WHERE rn = 1)
SELECT event_id, cluster, tick_time, pod, anomaly_score,
       CAST(row_number() OVER (PARTITION BY cluster, tick_time ORDER BY anomaly_score DESC NULLS LAST, pod, event_id) AS INTEGER) AS rank
FROM events
