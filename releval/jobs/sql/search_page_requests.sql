SELECT * FROM search_requests WHERE (contains(params['title'], 'Special:Search') OR contains(params['title'], 'Special:MediaSearch'))
