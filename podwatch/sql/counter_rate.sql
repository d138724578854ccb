WITH ticks AS (SELECT k, TIMESTAMPTZ '2026-03-02 08:00:00+00' + to_seconds(15 * k) AS tick, epoch_us(TIMESTAMPTZ '2026-03-02 08:00:00+00') + k * 15000000 AS t_us FROM range(0, 721) r(k)),
clean AS (
  SELECT metric, labels, ts, max(value) AS value
  FROM metric_samples
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND ts > TIMESTAMPTZ '2026-03-02 08:00:00+00' - INTERVAL 300 SECOND AND ts <= TIMESTAMPTZ '2026-03-02 11:00:00+00'
    AND (metric IN ('container_cpu_usage_seconds_total', 'container_network_receive_bytes_total', 'container_network_transmit_bytes_total'))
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
