-- uses: valid_ratings, genre_pairs
SELECT genre, rating_year, count(DISTINCT userId) AS audience
FROM (SELECT *, CAST(year(ts) AS INT) AS rating_year FROM valid_ratings JOIN genre_pairs USING (movieId))
GROUP BY GROUPING SETS ((genre, rating_year), (genre))
