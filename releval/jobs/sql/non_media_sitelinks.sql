SELECT id, snapshot, CAST(pos AS INTEGER) AS pos, l.site AS site, l.title AS title
FROM (SELECT id, snapshot, generate_subscripts(siteLinks, 1) - 1 AS pos, unnest(siteLinks) AS l
      FROM entities)
WHERE l.site IS NOT NULL AND l.site <> 'commonswiki'
