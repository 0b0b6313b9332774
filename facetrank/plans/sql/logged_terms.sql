-- uses: logged_search_keys
SELECT search_id, CAST(requested_at AS DATE) AS request_day, 'name' AS term_kind, unnest(name_keys) AS term
FROM logged_search_keys
UNION
SELECT search_id, CAST(requested_at AS DATE), 'genre', unnest(genre_keys) FROM logged_search_keys
