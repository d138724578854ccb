WITH events AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY tick_time) AS rn FROM score_events) WHERE rn = 1),
judged AS (
  SELECT e.*,
         CASE WHEN EXISTS (SELECT 1 FROM stress_injections i WHERE i.pod = e.pod AND i.started_at <= e.tick_time
                           AND e.tick_time < coalesce(i.ended_at, i.started_at + to_seconds(i.duration_s))) THEN 1 ELSE 0 END AS actual,
         CASE WHEN e.is_anomaly THEN 1 ELSE 0 END AS predicted
  FROM events e
), sc AS (
  SELECT 0 AS grp, anomaly_score AS score, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual <> 1) AS neg
  FROM judged WHERE anomaly_score IS NOT NULL GROUP BY grp, anomaly_score
), cum AS (SELECT *, sum(neg) OVER (PARTITION BY grp ORDER BY score) - neg AS below FROM sc),
a AS (SELECT grp, sum(pos) AS positives, sum(neg) AS negatives, sum(pos * (below + 0.5 * neg)) AS wins FROM cum GROUP BY grp)
SELECT CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS auc
FROM a
