WITH clean AS (
  SELECT metric, labels, ts, max(value) AS value FROM metric_samples
  WHERE value IS NOT NULL AND NOT isnan(value) AND ts > TIMESTAMPTZ '2026-03-02 10:55:00+00' AND ts <= TIMESTAMPTZ '2026-03-02 11:00:00+00' AND (true)
  GROUP BY metric, labels, ts
)
SELECT metric, labels, max(ts) AS ts, arg_max(value, ts) AS value FROM clean GROUP BY metric, labels
