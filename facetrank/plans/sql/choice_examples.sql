-- uses: logged_search_keys
SELECT name_match, genre_match, rating_z, recency, label
FROM (
    SELECT query_id AS search_id, @integer(movie_id) AS movieId, CAST(bool_or(chosen) AS DOUBLE) AS label
    FROM search_feedback
    WHERE chosen IS NOT NULL
    GROUP BY ALL
)
JOIN @over(scored_candidates, searches = logged_search_keys) USING (search_id, movieId)
