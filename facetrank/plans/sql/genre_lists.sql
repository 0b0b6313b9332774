WITH cells AS (SELECT genres AS cell FROM raw_movies)
FROM @over(list_entries, list_cells = cells)
