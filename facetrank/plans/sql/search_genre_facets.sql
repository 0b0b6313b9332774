-- uses: saved_search_keys, actor_index, genre_pairs
SELECT search_id, genre, count(DISTINCT movieId) AS movie_count, list_contains(genre_keys, genre) AS is_requested
FROM (SELECT *, unnest(name_keys) AS name_norm FROM saved_search_keys)
JOIN actor_index USING (name_norm)
JOIN genre_pairs USING (movieId)
GROUP BY ALL
