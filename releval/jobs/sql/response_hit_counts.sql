WITH r AS (SELECT DISTINCT * FROM search_responses),
p AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.__main__.result.hits.hits') END AS hv
  FROM r
), c AS (
  SELECT *,
    CASE
      WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
      WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
      WHEN hv IS NULL THEN 'missing_keys'
      WHEN json_type(hv) = 'NULL' THEN 'no_results'
      WHEN json_type(hv) <> 'ARRAY' THEN 'missing_keys'
      WHEN json_array_length(hv) = 0 THEN 'no_results'
      WHEN EXISTS (SELECT 1 FROM unnest(json_extract(hv, '$[*]')[1:50]) t(h)
                   WHERE coalesce(json_type(h, '$._source.title'), '') <> 'VARCHAR'
                      OR coalesce(json_type(h, '$._score'), '') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'))
        THEN 'malformed_hit'
      ELSE 'ok'
    END AS status,
    CASE WHEN json_type(hv) = 'ARRAY' THEN json_extract(hv, '$[*]') END AS hl
  FROM p
), cls AS (
  SELECT *, CAST(CASE WHEN status IN ('no_results', 'malformed_hit', 'ok')
                  THEN CASE WHEN json_type(hv) = 'NULL' THEN 0 ELSE json_array_length(hv) END END AS INTEGER) AS n_hits
  FROM c
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY term, language ORDER BY fetched_at DESC, response_id DESC) AS rn FROM cls) WHERE rn = 1
)
SELECT b.bucket, count(l.n_hits) AS n FROM (VALUES ('0', 0, 0), ('1-11', 1, 11), ('12-50', 12, 50), ('51+', 51, 2147483647)) b(bucket, lo, hi)
LEFT JOIN latest l ON l.n_hits BETWEEN b.lo AND b.hi GROUP BY b.bucket
