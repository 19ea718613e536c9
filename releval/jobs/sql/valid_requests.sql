SELECT * FROM search_requests WHERE database = 'commonswiki' AND source = 'web' AND params IS NOT NULL AND hits IS NOT NULL
    AND params['uselang'] IS NOT NULL
