SELECT search_id, term, language, count(*) AS n_rows, count(rating) AS n_rated,
       count(*) FILTER (WHERE rating = 1) AS n_pos, count(*) FILTER (WHERE rating = -1) AS n_neg,
       count(*) FILTER (WHERE rating = 0) AS n_zero, count(rating) = count(*) AS done
FROM labeling_rows GROUP BY ALL
