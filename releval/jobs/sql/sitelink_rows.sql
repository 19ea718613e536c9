SELECT id, snapshot, CAST(pos AS INTEGER) AS pos, l.site AS site, l.title AS title,
       CAST(coalesce(len(l.badges), 0) AS INTEGER) AS n_badges
FROM (SELECT id, snapshot, generate_subscripts(siteLinks, 1) - 1 AS pos, unnest(siteLinks) AS l
      FROM entities)
