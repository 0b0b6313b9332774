-- uses: saved_search_keys
WITH survivors AS (
    FROM @over(matched_candidates, searches = saved_search_keys)
    WHERE matched_names = n_names AND matched_genres = n_genres
)
SELECT search_id, rank, score, movieId, title, year, explanation FROM @over(best_contenders, contenders = survivors)
