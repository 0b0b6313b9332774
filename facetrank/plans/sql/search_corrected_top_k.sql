-- uses: logged_search_keys, search_name_suggestions
WITH corrected AS (
    SELECT search_id, list(coalesce(suggestion, term) ORDER BY place) AS name_keys, genre_keys, n_names, n_genres, k
    FROM (SELECT *, unnest(name_keys) AS term, generate_subscripts(name_keys, 1) AS place FROM logged_search_keys)
    LEFT JOIN (FROM search_name_suggestions WHERE rank = 1) USING (term)
    GROUP BY search_id, genre_keys, n_names, n_genres, k
    HAVING count(suggestion) > 0
)
SELECT search_id AS query_id, name_keys, rank, score, movieId, title, year, explanation
FROM @over(best_candidates, searches = corrected) JOIN corrected USING (search_id)
