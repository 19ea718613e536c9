-- DuckDB's lower() uses simple case mapping, so dotted capital I and a word-final
-- capital sigma are mapped first, as full Unicode lower-casing does.
WITH q AS (
  SELECT *, trim(lower(regexp_replace(replace(params['search'], chr(304), chr(105) || chr(775)), '(\pL)' || chr(931) || '(\PL|$)', '\1' || chr(962) || '\2', 'g')), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS term, params['search'] AS raw,
         http.client_ip AS ip, params['uselang'] AS lang
  FROM search_requests
  WHERE database = 'commonswiki' AND source = 'web' AND params IS NOT NULL AND hits IS NOT NULL
    AND params['uselang'] IS NOT NULL
    AND (contains(params['title'], 'Special:Search') OR contains(params['title'], 'Special:MediaSearch'))
    AND contains(http.request_headers['referer'], 'index.php')
), stats AS (
  SELECT term, count(ip) AS freq, list_sort(list_distinct(list(lang))) AS langs
  FROM q WHERE term IS NOT NULL GROUP BY term
), words AS (
  SELECT DISTINCT trim(lower(word), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS word
  FROM blocklist
), w AS (SELECT word FROM words WHERE word IS NOT NULL AND length(word) > 0), s AS (SELECT term, freq, langs, CAST(row_number() OVER (ORDER BY -ln(((('0x' || substr(md5('1984|term|' || term), 1, 13))::BIGINT + 0.5) / 4503599627370496.0)) / freq, term) AS INTEGER) AS draw_rank
  FROM stats WHERE freq > 0 ORDER BY draw_rank LIMIT 1000), sampled AS (
SELECT term, freq, CASE WHEN len(langs) > 0 THEN langs[CAST(floor(((('0x' || substr(md5('1984|lang|' || term), 1, 13))::BIGINT + 0.5) / 4503599627370496.0) * len(langs)) AS BIGINT) + 1] END AS language, draw_rank FROM s WHERE NOT EXISTS (SELECT 1 FROM w WHERE contains(s.term, w.word))
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY term, language ORDER BY fetched_at DESC, response_id DESC) AS rn
                 FROM search_responses) WHERE rn = 1
), answered AS (
  SELECT s.term, s.language, s.draw_rank, l.response_id, l.fetched_at, l.http_status, l.body
  FROM sampled s LEFT JOIN latest l ON s.term = l.term AND s.language = l.language
), r AS (SELECT * FROM answered),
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
), usable AS (
  SELECT *, CAST(row_number() OVER (ORDER BY draw_rank) AS INTEGER) AS search_id FROM cls WHERE status = 'ok'
), hits AS (
  SELECT search_id, term, language, CAST(generate_subscripts(hl, 1) - 1 AS INTEGER) AS pos, unnest(hl) AS h FROM usable
), hitv AS (
  SELECT search_id, term, language, pos,
         CASE WHEN json_type(h, '$._source.title') = 'VARCHAR' THEN h->>'$._source.title' END AS result,
         CASE WHEN json_type(h, '$._score') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(h->>'$._score' AS DOUBLE) END AS score
  FROM hits
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY ((('0x' || substr(md5('1984|hit|' || term || '|' || CAST(pos AS VARCHAR)), 1, 13))::BIGINT + 0.5) / 4503599627370496.0), pos) AS rk FROM hitv WHERE pos < 50
)
SELECT search_id, term, language, result, score FROM ranked WHERE rk <= 12
