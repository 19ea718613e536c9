SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ingested) AS rn FROM search_requests
) WHERE rn = 1
