SELECT * FROM search_requests WHERE contains(http.request_headers['referer'], 'index.php')
