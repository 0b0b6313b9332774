-- uses: movies_dedup, credit_entries
WITH casts AS (
    SELECT movieId, list(name ORDER BY billing, personId)[:5] AS top_cast, count(*) AS cast_size
    FROM (
        SELECT movieId, personId, min(name) AS name, min(billing_order) AS billing
        FROM credit_entries WHERE role = 'actor' GROUP BY ALL
    )
    GROUP BY movieId
),
directing AS (
    SELECT movieId, list(name ORDER BY personId) AS directors
    FROM (SELECT movieId, personId, min(name) AS name FROM credit_entries WHERE job = 'Director' GROUP BY ALL)
    GROUP BY movieId
),
crews AS (SELECT movieId, count(DISTINCT personId) AS crew_size FROM credit_entries WHERE role = 'crew' GROUP BY ALL)
SELECT
    movieId,
    title,
    year,
    genres,
    coalesce(top_cast, []) AS top_cast,
    coalesce(directors, []) AS directors,
    coalesce(cast_size, 0) AS cast_size,
    coalesce(crew_size, 0) AS crew_size
FROM movies_dedup LEFT JOIN casts USING (movieId) LEFT JOIN directing USING (movieId) LEFT JOIN crews USING (movieId)
