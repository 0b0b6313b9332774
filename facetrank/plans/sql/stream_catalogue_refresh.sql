-- uses: updated_raw_movies
FROM @over(genre_index, raw_movies = updated_raw_movies)
