-- The export that a rebuild after the updates would start from.
WITH winners AS (
    SELECT *, @integer(id) AS movieId
    FROM movie_updates
    WHERE movieId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movieId ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT id, title, release_date, genres, vote_average, vote_count
FROM raw_movies ANTI JOIN winners ON @integer(raw_movies.id) = movieId
UNION ALL
SELECT id, title, release_date, genres, vote_average, vote_count FROM winners WHERE NOT is_deleted
