-- uses: ratings_current
SELECT movieId, count(*) AS vote_count, avg(rating) AS mean_rating, max(ts) AS last_rated
FROM ratings_current
GROUP BY ALL
