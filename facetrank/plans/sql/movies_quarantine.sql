-- uses: typed_movies
SELECT raw.id, title, raw.vote_average, CASE
    WHEN raw.vote_average IS NULL THEN 'rating_missing'
    WHEN typed.vote_average IS NULL OR regexp_matches(raw.vote_average, 'NaN|Infinity') THEN 'rating_unreadable'
    WHEN typed.vote_average NOT BETWEEN 0 AND 10 THEN 'rating_out_of_range'
    WHEN movieId IS NULL THEN 'id_unreadable'
END AS reason
FROM typed_movies AS typed
WHERE reason IS NOT NULL
