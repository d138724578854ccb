WITH events AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY tick_time) AS rn FROM score_events) WHERE rn = 1),
h AS (SELECT *, coalesce(is_anomaly, false) AS hit FROM events),
g AS (SELECT *, sum(CASE WHEN hit THEN 0 ELSE 1 END) OVER (PARTITION BY cluster, pod ORDER BY tick_time, event_id ROWS UNBOUNDED PRECEDING) AS island FROM h),
s AS (SELECT *, CASE WHEN hit THEN CAST(sum(CASE WHEN hit THEN 1 ELSE 0 END) OVER (PARTITION BY cluster, pod, island ORDER BY tick_time, event_id ROWS UNBOUNDED PRECEDING) AS INTEGER) ELSE 0 END AS streak FROM g)
SELECT event_id, cluster, pod, tick_time, anomaly_score, is_anomaly AS model_flag, streak,
       hit AND streak >= 3 AS is_anomaly,
       CASE WHEN hit AND streak < 3 THEN 'pending' ELSE CASE WHEN anomaly_score IS NULL THEN NULL WHEN anomaly_score < 0.58::DOUBLE THEN 'normal' WHEN anomaly_score < 0.58::DOUBLE * 1.5::DOUBLE THEN 'warning' ELSE 'critical' END END AS severity
FROM s
