WITH memory AS (
WITH ticks AS (SELECT k, TIMESTAMPTZ '2026-03-02 08:00:00+00' + to_seconds(15 * k) AS tick, epoch_us(TIMESTAMPTZ '2026-03-02 08:00:00+00') + k * 15000000 AS t_us FROM range(0, 721) r(k)),
clean AS (
  SELECT metric, labels, ts, max(value) AS value
  FROM metric_samples
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND ts > TIMESTAMPTZ '2026-03-02 08:00:00+00' - INTERVAL 300 SECOND AND ts <= TIMESTAMPTZ '2026-03-02 11:00:00+00'
    AND (metric = 'container_memory_working_set_bytes' AND coalesce(labels['namespace'], '') = 'apps' AND coalesce(labels['container'], '') <> '')
  GROUP BY metric, labels, ts
)
,
resampled AS (
  SELECT c.metric, c.labels, t.tick, arg_max(c.value, c.ts) AS value
  FROM ticks t JOIN clean c ON c.ts > t.tick - INTERVAL 300 SECOND AND c.ts <= t.tick
  GROUP BY c.metric, c.labels, t.tick
)
SELECT coalesce(labels['cluster'], '') AS cluster, coalesce(labels['pod'], '') AS pod, tick, sum(value) AS memory_working_set_bytes FROM resampled GROUP BY ALL
),
trend AS (
  SELECT cluster, pod, count(*) AS ticks, min(tick) AS first_tick, max(tick) AS last_tick, avg(memory_working_set_bytes) AS mean_bytes,
         regr_slope(memory_working_set_bytes, (epoch_us(tick) - epoch_us(TIMESTAMPTZ '2026-03-02 08:00:00+00')) / 3.6e9) AS bytes_per_hour
  FROM memory WHERE NOT isinf(memory_working_set_bytes) GROUP BY cluster, pod HAVING count(*) > 1
)
SELECT *, bytes_per_hour / nullif(mean_bytes, 0) AS hourly_growth,
       CAST(row_number() OVER (ORDER BY bytes_per_hour DESC, cluster, pod) AS INTEGER) AS rank
FROM trend
