WITH parsed AS (
  SELECT response_id, collection_id, caller, query_name, query_kind, http_status, eval_end, requested_at,
         try_cast(body AS JSON) AS j
  FROM range_responses
),
usable AS (SELECT * FROM parsed WHERE http_status = 200 AND json_extract_string(j, '$.status') = 'success'),
res AS (
  SELECT p.response_id, p.collection_id, p.query_name,
         (p.http_status = 200 AND coalesce(json_extract_string(p.j, '$.status') = 'success', false)) AS ok,
         from_json(json_extract(p.j, '$.data.result'),
                   '[{"metric":"MAP(VARCHAR, VARCHAR)","values":"VARCHAR[][]","value":"VARCHAR[]"}]') AS r
  FROM parsed p
)
SELECT response_id, collection_id, query_name, ok,
       CASE WHEN ok THEN CAST(coalesce(len(r), 0) AS BIGINT) ELSE 0 END AS series,
       CASE WHEN ok THEN CAST(coalesce(list_sum(list_transform(r, lambda x: coalesce(len(x."values"), CASE WHEN x.value IS NOT NULL THEN 1 ELSE 0 END))), 0) AS BIGINT) ELSE 0 END AS points
FROM res
