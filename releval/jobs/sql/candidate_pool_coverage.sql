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
), hits AS (
  SELECT response_id, term, language, fetched_at, status,
         CAST(generate_subscripts(hl, 1) - 1 AS INTEGER) AS pos, unnest(hl) AS h
  FROM latest WHERE hl IS NOT NULL AND status = 'ok'
), hitv AS (
  SELECT response_id, term, language, fetched_at, status, pos,
         CASE WHEN json_type(h, '$._source.title') = 'VARCHAR' THEN h->>'$._source.title' END AS result,
         CASE WHEN json_type(h, '$._score') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(h->>'$._score' AS DOUBLE) END AS score
  FROM hits
), labeled AS (
  SELECT term, language, result, count(*) AS n_rows, count(rating) AS n_ratings FROM labeling_rows GROUP BY ALL
)
SELECT h.term, h.language, count(*) AS n_pool, count(l.n_rows) AS n_labeled,
       count(*) FILTER (WHERE l.n_ratings > 0) AS n_rated
FROM hitv h LEFT JOIN labeled l ON h.term = l.term AND h.language = l.language AND h.result = l.result
WHERE h.pos < 50
GROUP BY h.term, h.language
