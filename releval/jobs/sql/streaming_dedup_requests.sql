SELECT request_id, dt, min(ingested) AS ingested FROM search_requests GROUP BY request_id, dt
