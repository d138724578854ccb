WITH parsed AS (
  SELECT response_id, collection_id, caller, query_name, query_kind, http_status, eval_end, requested_at,
         try_cast(body AS JSON) AS j
  FROM range_responses
),
usable AS (SELECT * FROM parsed WHERE http_status = 200 AND json_extract_string(j, '$.status') = 'success'),
series AS (
  SELECT response_id, collection_id, query_name,
         unnest(from_json(json_extract(j, '$.data.result'),
                          '[{"metric":"MAP(VARCHAR, VARCHAR)","value":"VARCHAR[]"}]')) AS s
  FROM usable WHERE query_kind = 'instant'
)
SELECT response_id, collection_id, query_name, coalesce(s.metric['pod'], 'unknown') AS pod,
       make_timestamptz(CAST(round(try_cast(s.value[1] AS DOUBLE) * 1000) AS BIGINT) * 1000) AS timestamp,
       CASE WHEN isnan(try_cast(s.value[2] AS DOUBLE)) THEN NULL ELSE try_cast(s.value[2] AS DOUBLE) END AS value
FROM series
