-- uses: logged_search_keys
SELECT
    search_id AS query_id,
    count(*) FILTER (matched_names > 0) AS any_name,
    count(*) FILTER (matched_genres > 0) AS any_genre,
    count(*) FILTER (matched_names > 0 OR matched_genres > 0) AS any_term,
    count(*) FILTER (matched_names = n_names AND matched_genres = n_genres) AS all_terms
FROM (SELECT search_id FROM logged_search_keys)
LEFT JOIN @over(matched_candidates, searches = logged_search_keys) USING (search_id)
GROUP BY ALL
