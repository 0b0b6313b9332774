-- uses: unmatched_scores, actor_index
SELECT name_norm, @rank_within(name_norm) AS rank, score, movieId, title, year
FROM (SELECT * REPLACE (0.45e0 + score AS score) FROM unmatched_scores JOIN actor_index USING (movieId))
WHERE name_norm <> ''
QUALIFY rank <= 10
