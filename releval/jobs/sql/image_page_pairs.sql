WITH c AS (
  SELECT id, siteLinks, generate_subscripts(claims, 1) - 1 AS claim_pos, unnest(claims) AS c
  FROM entities WHERE snapshot = '2021-12-13' AND typ = 'item'
), l AS (
  SELECT id, claim_pos, c.rank AS rank, c.mainSnak.dataValue.value AS value,
         generate_subscripts(siteLinks, 1) - 1 AS link_pos, unnest(siteLinks) AS l
  FROM c WHERE c.mainSnak.property = 'P18'
)
SELECT id, CAST(claim_pos AS INTEGER) AS claim_pos, CAST(link_pos AS INTEGER) AS link_pos,
       rank, value, l.site AS site, l.title AS title
FROM l WHERE l.site IS NOT NULL AND l.site <> 'commonswiki'
