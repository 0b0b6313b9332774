-- uses: updated_raw_movies
FROM @over(movies_clean, raw_movies = updated_raw_movies)
