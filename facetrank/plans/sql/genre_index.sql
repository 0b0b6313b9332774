-- uses: movies_clean
SELECT nullif(unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL] END), '') AS genre, movieId FROM movies_clean
