SELECT snapshot, c.mainSnak.property AS property, c.rank AS rank,
       count(*) AS n_claims, count(DISTINCT id) AS n_entities
FROM (SELECT id, snapshot, unnest(claims) AS c FROM entities)
GROUP BY ALL
