WITH events AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY tick_time) AS rn FROM score_events) WHERE rn = 1),
judged AS (
  SELECT e.*,
         CASE WHEN EXISTS (SELECT 1 FROM stress_injections i WHERE i.pod = e.pod AND i.started_at <= e.tick_time
                           AND e.tick_time < coalesce(i.ended_at, i.started_at + to_seconds(i.duration_s))) THEN 1 ELSE 0 END AS actual,
         CASE WHEN e.is_anomaly THEN 1 ELSE 0 END AS predicted
  FROM events e
),
s AS (SELECT actual, anomaly_score AS score FROM judged WHERE anomaly_score IS NOT NULL),
b0 AS (SELECT actual, min(score) AS lo0, max(score) AS hi0 FROM s GROUP BY actual),
b AS (
  SELECT actual, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM b0
),
bw AS (SELECT *, (hi - lo) / 40.0 AS width FROM b),
binned AS (SELECT s.actual, least(CAST(floor((s.score - bw.lo) / bw.width) AS INTEGER) + 1, 40) AS bin FROM s JOIN bw USING (actual)),
counts AS (SELECT actual, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT actual, lo, width, CAST(unnest(range(1, 41)) AS INTEGER) AS bin FROM bw)
SELECT CAST(g.actual AS INTEGER) AS actual, g.bin, g.lo + (g.bin - 1) * g.width AS lower, g.lo + g.bin * g.width AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN counts c ON c.actual = g.actual AND c.bin = g.bin
