-- uses: movies_clean
SELECT year, count(*) AS row_count, count(DISTINCT movieId) AS movie_count, avg(vote_average) AS mean_vote_average
FROM movies_clean
GROUP BY year
