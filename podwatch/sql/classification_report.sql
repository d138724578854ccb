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
m AS (
  SELECT *, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS p1, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS r1,
         coalesce(CAST(tn AS DOUBLE) / nullif(tn + fn, 0), 0.0) AS p0, coalesce(CAST(tn AS DOUBLE) / nullif(tn + fp, 0), 0.0) AS r0,
         tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS n
  FROM counts
),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0 FROM m)
SELECT '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(s0 AS BIGINT) AS support FROM f UNION ALL
SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce(CAST(tp + tn AS DOUBLE) / nullif(n, 0), 0.0), CAST(n AS BIGINT) FROM f UNION ALL
SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f UNION ALL
SELECT 'weighted avg', coalesce(CAST(p0 * s0 + p1 * s1 AS DOUBLE) / nullif(n, 0), 0.0), coalesce(CAST(r0 * s0 + r1 * s1 AS DOUBLE) / nullif(n, 0), 0.0), coalesce(CAST(f0 * s0 + f1 * s1 AS DOUBLE) / nullif(n, 0), 0.0), CAST(n AS BIGINT) FROM f
