FROM @over(search_keys, typed_searches = saved_searches)
