WITH d AS (SELECT CAST(timezone('UTC', dt) AS DATE) AS day,
  (epoch_us(ingested) - epoch_us(dt)) / 1e6 AS delay FROM search_requests)
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3600) AS n_late_1h,
       count(*) FILTER (WHERE delay > 86400) AS n_late_1d, CAST(max(delay) AS DOUBLE) AS max_delay_s
FROM d GROUP BY day
