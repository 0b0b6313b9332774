-- uses: ratings_current, movies_dedup
SELECT
    movieId,
    count(*) AS rating_count,
    avg(rating) AS mean_rating,
    stddev_pop(rating) AS rating_stddev,
    median(rating) AS median_rating,
    max(ts) AS last_rated,
    vote_average,
    2 * avg(rating) AS scaled_rating
FROM ratings_current LEFT JOIN movies_dedup USING (movieId)
GROUP BY movieId, vote_average
