-- uses: standard_search_keys, ratings_current
WITH rated AS (
    SELECT * REPLACE (mean_rating AS vote_average)
    FROM @over(matched_candidates, searches = standard_search_keys)
    JOIN (SELECT movieId, avg(rating) AS mean_rating, count(*) AS rating_count FROM ratings_current GROUP BY ALL)
        USING (movieId)
    WHERE search_id = 'q3'
)
SELECT rank, score, movieId, title, year, mean_rating, rating_count FROM @over(best_contenders, contenders = rated)
