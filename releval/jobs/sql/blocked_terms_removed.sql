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
), w AS (SELECT word FROM words WHERE word IS NOT NULL AND length(word) > 0)
SELECT term, freq, langs FROM stats WHERE NOT EXISTS (SELECT 1 FROM w WHERE contains(stats.term, w.word))
