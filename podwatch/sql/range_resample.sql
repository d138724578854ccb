WITH ticks AS (SELECT k, TIMESTAMPTZ '2026-03-02 08:00:00+00' + to_seconds(15 * k) AS tick, epoch_us(TIMESTAMPTZ '2026-03-02 08:00:00+00') + k * 15000000 AS t_us FROM range(0, 721) r(k)),
clean AS (
  SELECT metric, labels, ts, max(value) AS value
  FROM metric_samples
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND ts > TIMESTAMPTZ '2026-03-02 08:00:00+00' - INTERVAL 300 SECOND AND ts <= TIMESTAMPTZ '2026-03-02 11:00:00+00'
    AND (metric IS NOT NULL)
  GROUP BY metric, labels, ts
)
,
resampled AS (
  SELECT c.metric, c.labels, t.tick, arg_max(c.value, c.ts) AS value
  FROM ticks t JOIN clean c ON c.ts > t.tick - INTERVAL 300 SECOND AND c.ts <= t.tick
  GROUP BY c.metric, c.labels, t.tick
)
SELECT metric, labels, tick, value FROM resampled
