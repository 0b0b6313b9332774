-- uses: movies_dedup, genre_pairs
WITH dated AS (SELECT movieId, vote_average, year // 10 * 10 AS decade FROM movies_dedup),
members AS (
    SELECT 'genre_decade' AS level, genre, decade, vote_average FROM dated LEFT JOIN genre_pairs USING (movieId)
    UNION ALL SELECT 'genre', genre, NULL, vote_average FROM dated LEFT JOIN genre_pairs USING (movieId)
    UNION ALL SELECT 'decade', NULL, decade, vote_average FROM dated
    UNION ALL SELECT 'total', NULL, NULL, vote_average FROM dated
)
SELECT
    level,
    genre,
    decade,
    count(*) AS movie_count,
    avg(vote_average) AS mean_rating,
    stddev_pop(vote_average) AS rating_stddev
FROM members
GROUP BY ALL
