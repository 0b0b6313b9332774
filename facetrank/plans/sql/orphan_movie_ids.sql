-- uses: typed_movies, movies_clean, roles_flatten, ratings_load
WITH counts AS (
    SELECT
        movieId,
        count(*) FILTER (source = 'movies') AS movie_rows,
        count(*) FILTER (source = 'roles') AS role_rows,
        count(*) FILTER (source = 'ratings') AS rating_rows
    FROM (
        SELECT movieId, 'movies' AS source FROM movies_clean
        UNION ALL SELECT movieId, 'roles' FROM roles_flatten
        UNION ALL SELECT movieId, 'ratings' FROM ratings_load
    )
    WHERE movieId IS NOT NULL
    GROUP BY movieId
)
SELECT movieId, CASE
    WHEN movie_rows > 0 THEN 'no_credits'
    WHEN movieId IN (SELECT movieId FROM typed_movies) THEN 'movie_rejected'
    ELSE 'movie_unknown'
END AS problem, movie_rows, role_rows, rating_rows
FROM counts
WHERE movie_rows = 0 OR role_rows = 0
