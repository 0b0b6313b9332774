-- uses: ratings_current, genre_pairs
SELECT
    userId,
    genre,
    count(*) AS rating_count,
    count(*) FILTER (rating >= 4) AS liked_count,
    avg(rating) AS mean_rating,
    count(*) / rated AS share
FROM (
    SELECT *, count(DISTINCT movieId) OVER (PARTITION BY userId) AS rated
    FROM ratings_current JOIN genre_pairs USING (movieId)
)
GROUP BY userId, genre, rated
