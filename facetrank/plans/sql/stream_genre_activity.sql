-- uses: valid_ratings, genre_pairs
SELECT
    CAST(ts AS DATE) - CAST(days_back AS INT) AS window_start,
    genre,
    count(*) AS rating_count,
    avg(rating) AS mean_rating
FROM valid_ratings JOIN genre_pairs USING (movieId), range(7) AS offsets (days_back)
GROUP BY ALL
