WITH latest AS (
  SELECT term, language, http_status, body FROM search_responses
  QUALIFY row_number() OVER (PARTITION BY term, language ORDER BY fetched_at DESC, response_id DESC) = 1
), lists AS (
  SELECT term, language, CASE WHEN json_valid(body) THEN json_extract(body, '$.__main__.result.hits.hits') END AS hits
  FROM latest WHERE http_status < 400
), hits AS (
  SELECT term, language, generate_subscripts(json_extract(hits, '$[*]'), 1) AS pos, unnest(json_extract(hits, '$[*]')) AS h
  FROM lists WHERE json_type(hits) = 'ARRAY'
), ranked AS (
  SELECT term, language, h ->> '$._source.title' AS result, min(pos) AS pos
  FROM hits WHERE pos <= 50 AND json_type(h, '$._source.title') = 'VARCHAR' GROUP BY ALL
), opinions AS (
  SELECT term, language, result, avg(rating) > 0 AS good
  FROM (SELECT term, language, result, rating FROM labeling_rows UNION ALL SELECT term, language, result, rating FROM rated_results)
  GROUP BY ALL HAVING avg(rating) <> 0
), judged AS (
  SELECT *, count(*) FILTER (WHERE good) OVER w / count(*) OVER w AS precision_here
  FROM ranked JOIN opinions USING (term, language, result) WINDOW w AS (PARTITION BY term, language ORDER BY pos)
)
SELECT term, language, count(*) FILTER (WHERE good) AS n_good, count(*) FILTER (WHERE NOT good) AS n_bad,
       avg(good::INT) FILTER (WHERE pos <= 10) AS precision_10,
       count(*) FILTER (WHERE good) / (SELECT nullif(count(*), 0) FROM opinions o WHERE o.good AND o.term = j.term AND o.language = j.language) AS recall,
       coalesce(avg(precision_here) FILTER (WHERE good), 0) AS average_precision
FROM judged j GROUP BY term, language
