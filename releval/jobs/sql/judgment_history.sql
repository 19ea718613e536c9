WITH c AS (
  SELECT id, snapshot, siteLinks, unnest(claims) AS c
  FROM entities WHERE typ = 'item'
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
), s AS (
  SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS place FROM (SELECT DISTINCT snapshot FROM entities)
), t AS (
  SELECT DISTINCT searchTermExactMatchWikidataId, searchTerm, language, result, rating, place FROM judgments JOIN s USING (snapshot)
), runs AS (
  SELECT searchTermExactMatchWikidataId, searchTerm, language, result, rating, run, min(place) AS first, max(place) AS last
  FROM (SELECT *, place - row_number() OVER (PARTITION BY searchTermExactMatchWikidataId, searchTerm, language, result, rating ORDER BY place) AS run FROM t)
  GROUP BY ALL
)
SELECT searchTermExactMatchWikidataId, searchTerm, language, result, rating, a.snapshot AS first_snapshot, b.snapshot AS last_snapshot
FROM runs
JOIN s a ON a.place = first JOIN s b ON b.place = last
