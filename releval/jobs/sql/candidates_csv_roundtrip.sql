SELECT search_id, term, language, result, score FROM labeling_rows
