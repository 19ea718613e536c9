-- DuckDB's lower() uses simple case mapping, so dotted capital I and a word-final
-- capital sigma are mapped first, as full Unicode lower-casing does.
WITH claims AS (
  SELECT siteLinks, unnest(claims) AS c FROM entities WHERE snapshot = '2021-12-13' AND typ = 'item'
), links AS (
  SELECT c.mainSnak.dataValue.value AS value, CASE c.rank WHEN 'preferred' THEN 1 ELSE -1 END AS judgment, unnest(siteLinks) AS l
  FROM claims WHERE c.mainSnak.property = 'P18' AND c.rank IN ('preferred', 'deprecated')
), both_sides AS (
  SELECT l.title AS term,
         CASE WHEN strpos(l.site, 'wik') > 0 THEN substr(l.site, 1, strpos(l.site, 'wik') - 1) ELSE l.site END AS language,
         'File:' || CASE WHEN json_valid(value) AND json_type(value) = 'VARCHAR' THEN value::JSON ->> '$' END AS result,
         judgment, NULL AS rating
  FROM links WHERE l.site <> 'commonswiki'
  UNION ALL SELECT term, language, result, NULL, rating FROM labeling_rows
  UNION ALL SELECT term, language, result, NULL, rating FROM rated_results
), normalized AS (
  SELECT trim(lower(regexp_replace(replace(term, chr(304), chr(105) || chr(775)), '(\pL)' || chr(931) || '(\PL|$)', '\1' || chr(962) || '\2', 'g')), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS term, language, result, judgment, rating FROM both_sides
), keys AS (
  SELECT term, language, result, CASE WHEN min(judgment) = max(judgment) THEN max(judgment) END AS judgment,
         count(rating) AS n_ratings, count(*) FILTER (WHERE rating = 1) AS n_pos, count(*) FILTER (WHERE rating = -1) AS n_neg
  FROM normalized WHERE term IS NOT NULL AND language IS NOT NULL AND result IS NOT NULL
  GROUP BY term, language, result HAVING count(judgment) > 0 AND count(rating) > 0
)
SELECT term, language, result, judgment, n_ratings,
       CASE judgment WHEN 1 THEN n_pos WHEN -1 THEN n_neg ELSE 0 END AS n_agree
FROM keys
