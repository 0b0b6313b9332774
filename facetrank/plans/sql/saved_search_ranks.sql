-- uses: saved_search_keys
SELECT search_id, movieId, min(rank) AS rank FROM @over(best_candidates, searches = saved_search_keys) GROUP BY ALL
