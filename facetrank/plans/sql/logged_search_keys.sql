WITH requests AS (SELECT DISTINCT query_id AS search_id, requested_at, actors, genres, top_k FROM search_requests)
FROM @over(search_keys, typed_searches = requests)
