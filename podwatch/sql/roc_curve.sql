WITH events AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY tick_time) AS rn FROM score_events) WHERE rn = 1),
judged AS (
  SELECT e.*,
         CASE WHEN EXISTS (SELECT 1 FROM stress_injections i WHERE i.pod = e.pod AND i.started_at <= e.tick_time
                           AND e.tick_time < coalesce(i.ended_at, i.started_at + to_seconds(i.duration_s))) THEN 1 ELSE 0 END AS actual,
         CASE WHEN e.is_anomaly THEN 1 ELSE 0 END AS predicted
  FROM events e
), sc AS (
  SELECT anomaly_score AS score, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual <> 1) AS neg
  FROM judged WHERE anomaly_score IS NOT NULL GROUP BY anomaly_score
),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM sc),
cum AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn FROM sc)
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM tot WHERE P > 0 AND N > 0
UNION ALL
SELECT score, cn / N, cp / P FROM cum, tot WHERE P > 0 AND N > 0
