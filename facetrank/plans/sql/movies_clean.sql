-- uses: typed_movies
SELECT * EXCLUDE (raw) FROM typed_movies WHERE vote_average BETWEEN 0 AND 10
