WITH calls AS (
  SELECT answer_id, http_status, body, params['search'] AS term, params['uselang'] AS language, list_sort(map_keys(params)) AS keys, params['mediasearch_synonyms'] AS synonyms
  FROM service_answers WHERE params['limit'] = '50' AND params['cirrusDumpResult'] = '1' AND params['ns6'] = '1'
), kinds AS (
  SELECT *, len(keys) = 6 AS expanded FROM calls
  WHERE term IS NOT NULL AND language IS NOT NULL
    AND (keys = ['cirrusDumpResult', 'limit', 'ns6', 'search', 'uselang']
         OR keys = ['cirrusDumpResult', 'limit', 'mediasearch_synonyms', 'ns6', 'search', 'uselang'] AND synonyms = '1')
  QUALIFY row_number() OVER (PARTITION BY term, language, len(keys) ORDER BY answer_id DESC) = 1
), lists AS (
  SELECT term, language, expanded, CASE WHEN json_valid(body) THEN json_extract(body, '$.__main__.result.hits.hits') END AS hits
  FROM kinds WHERE http_status < 400
), usable AS (
  SELECT term, language, expanded, json_extract(hits, '$[*]')[1:50] AS hits FROM lists WHERE json_type(hits) = 'ARRAY'
), both_usable AS (
  SELECT term, language FROM usable GROUP BY ALL HAVING count(*) = 2
), titles AS (
  SELECT term, language, h ->> '$._source.title' AS result, bool_or(expanded) AS gained, bool_or(NOT expanded) AS lost
  FROM (SELECT term, language, expanded, unnest(hits) AS h FROM usable) WHERE json_type(h, '$._source.title') = 'VARCHAR' GROUP BY ALL
), opinions AS (
  SELECT term, language, result, avg(rating) AS mean
  FROM (SELECT term, language, result, rating FROM labeling_rows UNION ALL SELECT term, language, result, rating FROM rated_results) GROUP BY ALL
)
SELECT term, language, count(*) FILTER (WHERE gained AND lost) AS n_both,
       count(*) FILTER (WHERE gained AND NOT lost) AS n_gained, count(*) FILTER (WHERE lost AND NOT gained) AS n_lost,
       count(*) FILTER (WHERE gained AND NOT lost AND mean > 0) AS gained_good, count(*) FILTER (WHERE gained AND NOT lost AND mean < 0) AS gained_bad,
       count(*) FILTER (WHERE lost AND NOT gained AND mean > 0) AS lost_good, count(*) FILTER (WHERE lost AND NOT gained AND mean < 0) AS lost_bad
FROM both_usable LEFT JOIN titles USING (term, language) LEFT JOIN opinions USING (term, language, result)
GROUP BY term, language
