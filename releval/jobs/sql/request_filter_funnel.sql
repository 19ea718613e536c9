SELECT * FROM (VALUES (0, 'all'), (1, 'valid'), (2, 'search_page'), (3, 'referer')) s(step, name)
JOIN LATERAL (SELECT count(*) AS n FROM search_requests WHERE
  (s.step < 1 OR (database = 'commonswiki' AND source = 'web' AND params IS NOT NULL AND hits IS NOT NULL
    AND params['uselang'] IS NOT NULL))
  AND (s.step < 2 OR (contains(params['title'], 'Special:Search') OR contains(params['title'], 'Special:MediaSearch')))
  AND (s.step < 3 OR contains(http.request_headers['referer'], 'index.php'))) ON TRUE
