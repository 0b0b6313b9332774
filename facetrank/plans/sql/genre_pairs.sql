-- uses: genre_index
SELECT DISTINCT genre, movieId FROM genre_index WHERE genre IS NOT NULL AND movieId IS NOT NULL
