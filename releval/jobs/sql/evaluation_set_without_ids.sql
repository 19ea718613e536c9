-- DuckDB's lower() uses simple case mapping, so dotted capital I and a word-final
-- capital sigma are mapped first, as full Unicode lower-casing does.
WITH items AS (
  SELECT id, claims, siteLinks FROM entities WHERE snapshot = '2021-12-13' AND typ = 'item'
), links AS (
  SELECT id, claims, unnest(siteLinks) AS l FROM items
), pages AS (
  SELECT id, claims, l.title AS term, CASE WHEN strpos(l.site, 'wik') > 0 THEN substr(l.site, 1, strpos(l.site, 'wik') - 1) ELSE l.site END AS language
  FROM links WHERE l.site <> 'commonswiki'
), claimed AS (
  SELECT term, language, unnest(claims) AS c FROM pages
), judged AS (
  SELECT term, language, c.mainSnak.dataValue.value AS value, CASE c.rank WHEN 'preferred' THEN 1 ELSE -1 END AS vote
  FROM claimed WHERE c.mainSnak.property = 'P18' AND c.rank IN ('preferred', 'deprecated')
), votes AS (
  SELECT term, language, 'File:' || CASE WHEN json_valid(value) AND json_type(value) = 'VARCHAR' THEN value::JSON ->> '$' END AS result, vote, true AS once FROM judged
  UNION ALL SELECT term, language, result, sign(rating), false FROM labeling_rows
  UNION ALL SELECT term, language, result, sign(rating), false FROM rated_results
  UNION ALL SELECT term, language, id, 0, NULL FROM pages
), normalized AS (
  SELECT trim(lower(regexp_replace(replace(term, chr(304), chr(105) || chr(775)), '(\pL)' || chr(931) || '(\PL|$)', '\1' || chr(962) || '\2', 'g')), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS searchTerm, language, result, vote, once FROM votes
), counted AS (
  SELECT DISTINCT * FROM normalized WHERE once UNION ALL SELECT * FROM normalized WHERE NOT once
), named AS (
  SELECT searchTerm, language, min(result) AS searchTermExactMatchWikidataId FROM normalized WHERE once IS NULL GROUP BY ALL
), rated AS (
  SELECT searchTerm, language, result, CAST(sign(sum(vote)) AS INTEGER) AS rating
  FROM counted WHERE searchTerm IS NOT NULL AND language IS NOT NULL AND result IS NOT NULL GROUP BY ALL
)
SELECT searchTerm, searchTermExactMatchWikidataId, language, result, rating
FROM rated LEFT JOIN named USING (searchTerm, language) WHERE rating <> 0
