-- uses: updated_raw_movies, updated_raw_credits
FROM @over(search_batch_top_k, raw_movies = updated_raw_movies, raw_credits = updated_raw_credits)
