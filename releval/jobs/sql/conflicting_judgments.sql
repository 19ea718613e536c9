WITH c AS (
  SELECT id, snapshot, siteLinks, unnest(claims) AS c
  FROM entities WHERE snapshot IN ('2021-12-13') AND typ = 'item'
), l AS (
  SELECT id, snapshot, c.mainSnak.dataValue.value AS value,
         CASE c.rank WHEN 'preferred' THEN 1 WHEN 'deprecated' THEN -1 END AS rating,
         unnest(siteLinks) AS l
  FROM c WHERE c.mainSnak.property = 'P18' AND c.rank IN ('preferred', 'deprecated')
), judgments AS (
  SELECT l.title AS searchTerm, id AS searchTermExactMatchWikidataId,
         CASE WHEN strpos(l.site, 'wik') > 0 THEN substr(l.site, 1, strpos(l.site, 'wik') - 1) ELSE l.site END AS language,
         value AS result, CAST(rating AS INTEGER) AS rating, snapshot
  FROM l WHERE l.site IS NOT NULL AND l.site <> 'commonswiki'
)
SELECT searchTerm, language, result, count(*) FILTER (WHERE rating = 1) AS n_pos,
       count(*) FILTER (WHERE rating = -1) AS n_neg
FROM judgments WHERE result IS NOT NULL GROUP BY ALL HAVING count(*) > 1
