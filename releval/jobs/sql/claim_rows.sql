-- One row per statement of every entity row; rows without statements keep one NULL row.
SELECT id, snapshot, CAST(pos AS INTEGER) AS pos, c.id AS claim_id, c.mainSnak.property AS property,
       c.mainSnak.typ AS snak_type, c.rank AS rank, c.mainSnak.dataValue.value AS value
FROM (SELECT id, snapshot, generate_subscripts(claims, 1) - 1 AS pos, unnest(claims) AS c
      FROM entities)
UNION ALL
SELECT id, snapshot, NULL, NULL, NULL, NULL, NULL, NULL
FROM entities WHERE claims IS NULL OR len(claims) = 0
