WITH events AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY tick_time) AS rn FROM score_events) WHERE rn = 1),
judged AS (
  SELECT e.*,
         CASE WHEN EXISTS (SELECT 1 FROM stress_injections i WHERE i.pod = e.pod AND i.started_at <= e.tick_time
                           AND e.tick_time < coalesce(i.ended_at, i.started_at + to_seconds(i.duration_s))) THEN 1 ELSE 0 END AS actual,
         CASE WHEN e.is_anomaly THEN 1 ELSE 0 END AS predicted
  FROM events e
), counts AS (
  SELECT count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn
  FROM judged
),
m AS (SELECT *, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall FROM counts)
SELECT tp, fp, fn, tn, precision, recall, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1_score,
       tp + fp + fn + tn AS test_samples, tp + fp AS anomaly_samples_detected, tp + fn AS anomaly_samples_actual
FROM m
