-- uses: valid_ratings
FROM valid_ratings QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY ts DESC, rating DESC) = 1
