-- uses: index_entries, updated_raw_movies, updated_raw_credits
WITH rebuilt AS (FROM @over(index_entries, raw_movies = updated_raw_movies, raw_credits = updated_raw_credits))
SELECT *, 'added' AS change_kind FROM (FROM rebuilt EXCEPT FROM index_entries)
UNION ALL
SELECT *, 'removed' FROM (FROM index_entries EXCEPT FROM rebuilt)
