SELECT id, snapshot, CAST(pos AS INTEGER) AS pos, c.rank AS rank, c.mainSnak.dataValue.value AS value
FROM (SELECT id, snapshot, generate_subscripts(claims, 1) - 1 AS pos, unnest(claims) AS c
      FROM entities WHERE typ = 'item')
WHERE c.mainSnak.property = 'P18' AND c.rank IN ('preferred', 'deprecated')
