SELECT term, language, result, count(*) AS n_rows,
       list_sort(list_distinct(list(rating) FILTER (WHERE rating IS NOT NULL))) AS ratings
FROM labeling_rows GROUP BY ALL HAVING count(DISTINCT rating) >= 2
