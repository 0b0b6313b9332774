-- uses: typed_movies
SELECT * EXCLUDE (raw), count(*) OVER (PARTITION BY movieId) AS source_rows
FROM typed_movies
WHERE vote_average BETWEEN 0 AND 10 AND movieId IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY movieId ORDER BY vote_count DESC, vote_average DESC, year DESC, title, raw.genres
) = 1
