-- uses: saved_search_keys
FROM @over(scored_candidates, searches = saved_search_keys)
