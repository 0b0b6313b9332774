-- uses: standard_search_keys
FROM @over(scored_candidates, searches = standard_search_keys)
