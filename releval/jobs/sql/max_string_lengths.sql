SELECT CAST(greatest(coalesce(max(length(term)), 1), 1) AS INTEGER) AS term_len,
       CAST(greatest(coalesce(max(length(language)), 1), 1) AS INTEGER) AS language_len,
       CAST(greatest(coalesce(max(length(result)), 1), 1) AS INTEGER) AS result_len
FROM labeling_rows
