WITH numbered AS (
  SELECT row_number() OVER () AS row,
         COLUMNS('^(cpu_usage_rate|memory_working_set_bytes|network_(receive|transmit)_bytes_rate|pod_ready|restart_delta)')
  FROM labelled_runs),
long AS (
  SELECT row, feature, value FROM (UNPIVOT numbered ON COLUMNS(* EXCLUDE row) INTO NAME feature VALUE value)
  WHERE NOT isnan(value) AND NOT isinf(value)),
features AS (
  SELECT DISTINCT feature FROM numbered UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE row)))),
pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b,
         CASE WHEN stddev_samp(a.value) * stddev_samp(b.value) > 0
              THEN covar_samp(a.value, b.value) / (stddev_samp(a.value) * stddev_samp(b.value)) END AS corr
  FROM long a JOIN long b USING (row) GROUP BY ALL)
SELECT a.feature AS feature_a, b.feature AS feature_b, corr
FROM features a CROSS JOIN features b LEFT JOIN pairs ON feature_a = a.feature AND feature_b = b.feature
