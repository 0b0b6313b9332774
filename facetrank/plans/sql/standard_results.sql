-- uses: standard_search_keys
FROM @over(best_candidates, searches = standard_search_keys)
