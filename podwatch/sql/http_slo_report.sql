-- NaN is compared as text: Parquet statistics leave NaN out, so DuckDB takes isnan() for always false.
WITH service_rates AS (
WITH ticks AS (SELECT k, TIMESTAMPTZ '2026-03-02 08:00:00+00' + to_seconds(300 * k) AS tick, epoch_us(TIMESTAMPTZ '2026-03-02 08:00:00+00') + k * 300000000 AS t_us FROM range(0, 37) r(k)),
clean AS (
  SELECT metric, labels, ts, max(value) AS value
  FROM service_samples
  WHERE value IS NOT NULL AND CAST(value AS VARCHAR) <> 'nan'
    AND ts > TIMESTAMPTZ '2026-03-02 08:00:00+00' - INTERVAL 300 SECOND AND ts <= TIMESTAMPTZ '2026-03-02 11:00:00+00'
    AND metric IN ('http_requests_total', 'http_request_duration_seconds_bucket') AND labels['namespace'] = 'apps'
  GROUP BY metric, labels, ts
)
,
lagged AS (
  SELECT metric, labels, value, epoch_us(ts) AS us,
         lag(value) OVER w AS prev_v, lag(epoch_us(ts)) OVER w AS prev_us
  FROM clean WINDOW w AS (PARTITION BY metric, labels ORDER BY ts)
),
win AS (
  SELECT l.*, t.k, t.t_us FROM ticks t JOIN lagged l ON l.us > t.t_us - 300000000 AND l.us <= t.t_us
),
agg AS (
  SELECT metric, labels, k, t_us, count(*) AS n, min(us) AS t_first, max(us) AS t_last,
         arg_min(value, us) AS first_v, arg_max(value, us) AS last_v,
         sum(CASE WHEN prev_v IS NOT NULL AND value < prev_v AND prev_us > t_us - 300000000 THEN prev_v ELSE 0.0 END) AS resets,
         bool_or(isinf(value)) AS has_inf
  FROM win GROUP BY metric, labels, k, t_us HAVING count(*) >= 2
),
b AS (
  SELECT *, last_v - first_v + resets AS inc, (t_last - t_first) / 1e6 AS span,
         (t_first - (t_us - 300000000)) / 1e6 AS head0, (t_us - t_last) / 1e6 AS tail0
  FROM agg
),
c AS (SELECT *, span / (n - 1) AS gap FROM b),
d AS (
  SELECT *, CASE WHEN head0 >= gap * 1.1::DOUBLE THEN gap / 2 ELSE head0 END AS head1,
         CASE WHEN tail0 >= gap * 1.1::DOUBLE THEN gap / 2 ELSE tail0 END AS tail
  FROM c
),
e AS (SELECT *, CASE WHEN inc > 0 AND first_v >= 0 THEN least(head1, span * first_v / inc) ELSE head1 END AS head FROM d),
rates AS (
  SELECT metric, labels, make_timestamptz(t_us) AS tick,
         CASE WHEN has_inf THEN NULL ELSE inc * (span + head + tail) / span / 300.0::DOUBLE END AS rate
  FROM e
)
SELECT metric, labels, tick, rate FROM rates
),
requests AS (
  SELECT labels['cluster'] AS cluster, tick, sum(rate) AS request_rate,
         1 - coalesce(sum(rate) FILTER (labels['code'] LIKE '5%'), 0) / nullif(sum(rate), 0) AS availability
  FROM service_rates WHERE metric = 'http_requests_total' AND rate IS NOT NULL GROUP BY ALL
),
bounds AS (
  SELECT labels['cluster'] AS cluster, tick, CAST(replace(labels['le'], '+Inf', 'Infinity') AS DOUBLE) AS le, sum(rate) AS rate
  FROM service_rates WHERE metric = 'http_request_duration_seconds_bucket' AND rate IS NOT NULL GROUP BY ALL
),
raised AS (SELECT *, max(rate) OVER (PARTITION BY cluster, tick ORDER BY le) AS reached FROM bounds),
buckets AS (
  SELECT *, lag(le) OVER w AS lower, lag(reached, 1, 0) OVER w AS below,
         0.95::DOUBLE * max(CASE WHEN isinf(le) THEN reached END) OVER (PARTITION BY cluster, tick) AS wanted
  FROM raised WINDOW w AS (PARTITION BY cluster, tick ORDER BY le)
),
latency AS (
  SELECT cluster, tick, CASE WHEN isinf(le) THEN lower
         ELSE coalesce(lower, 0) + (le - coalesce(lower, 0)) * (wanted - below) / (reached - below) END AS latency_p95
  FROM buckets WHERE wanted > 0 AND reached >= wanted QUALIFY row_number() OVER (PARTITION BY cluster, tick ORDER BY le) = 1
)
SELECT cluster, tick, request_rate, availability,
       CASE WHEN availability IS NOT NULL THEN least(greatest((1 - availability) / 0.01::DOUBLE, 0), 1) END AS budget_used,
       availability >= 0.99::DOUBLE AS availability_met, latency_p95, latency_p95 <= 0.5::DOUBLE AS latency_met
FROM requests LEFT JOIN latency USING (cluster, tick)
