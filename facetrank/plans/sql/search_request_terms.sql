-- uses: logged_search_keys
SELECT search_id AS query_id, name_keys, genre_keys, n_names, n_genres, k FROM logged_search_keys
