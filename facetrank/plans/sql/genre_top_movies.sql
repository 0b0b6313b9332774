-- uses: unmatched_scores, genre_pairs
SELECT genre, @rank_within(genre) AS rank, score, movieId, title, year
FROM (SELECT * REPLACE (0.35e0 + score AS score) FROM unmatched_scores JOIN genre_pairs USING (movieId))
QUALIFY rank <= 10
