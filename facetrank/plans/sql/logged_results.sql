-- uses: logged_search_keys
FROM @over(best_candidates, searches = logged_search_keys)
