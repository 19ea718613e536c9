SELECT site,
       CASE WHEN strpos(site, 'wik') > 0 THEN substr(site, 1, strpos(site, 'wik') - 1) ELSE site END AS language,
       count(*) AS n_links
FROM (SELECT unnest(siteLinks).site AS site FROM entities)
WHERE site IS NOT NULL
GROUP BY site
