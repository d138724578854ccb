SELECT min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS rows
FROM labelled_runs WHERE label = 'anomaly' HAVING count(*) > 0
