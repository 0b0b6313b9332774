-- uses: saved_search_ranks, updated_raw_movies, updated_raw_credits
WITH later AS (FROM @over(saved_search_ranks, raw_movies = updated_raw_movies, raw_credits = updated_raw_credits))
SELECT search_id, movieId, earlier.rank AS old_rank, later.rank AS new_rank
FROM saved_search_ranks AS earlier FULL JOIN later USING (search_id, movieId)
