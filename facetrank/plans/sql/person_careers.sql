-- uses: roles_flatten, movies_dedup, genre_pairs
WITH films AS (
    SELECT personId, movieId, year, vote_average, bool_or(role = 'actor') AS acted, bool_or(role = 'crew') AS crewed
    FROM roles_flatten JOIN movies_dedup USING (movieId)
    GROUP BY ALL
),
main_genres AS (
    SELECT personId, genre AS main_genre
    FROM films JOIN genre_pairs USING (movieId)
    GROUP BY personId, genre
    QUALIFY row_number() OVER (PARTITION BY personId ORDER BY count(*) DESC, genre) = 1
)
SELECT
    personId,
    count(*) AS movie_count,
    count(*) FILTER (acted) AS acted_count,
    count(*) FILTER (crewed) AS crew_count,
    min(year) AS first_year,
    max(year) AS last_year,
    avg(vote_average) AS mean_rating,
    main_genre
FROM films LEFT JOIN main_genres USING (personId)
GROUP BY ALL
