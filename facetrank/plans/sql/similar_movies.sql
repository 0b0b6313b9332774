-- uses: movies_clean, credit_entries, genre_pairs
WITH leads AS (
    SELECT movieId, list(name_norm ORDER BY billing, name_norm)[:2] AS names
    FROM (
        SELECT movieId, @name_key(name) AS name_norm, min(billing_order) AS billing
        FROM credit_entries WHERE role = 'actor' GROUP BY ALL
    )
    WHERE name_norm <> ''
    GROUP BY movieId
),
sources AS (
    SELECT
        movieId AS search_id,
        coalesce(names, []) AS name_keys,
        coalesce(genres, []) AS genre_keys,
        len(name_keys) AS n_names,
        len(genre_keys) AS n_genres,
        10 AS k
    FROM (SELECT DISTINCT movieId FROM movies_clean WHERE movieId IS NOT NULL)
    LEFT JOIN leads USING (movieId)
    LEFT JOIN (SELECT movieId, list(genre) AS genres FROM genre_pairs GROUP BY movieId) USING (movieId)
)
SELECT search_id AS source_id, @rank_within(search_id) AS rank, score, movieId
FROM @over(scored_candidates, searches = sources)
WHERE movieId <> search_id
QUALIFY rank <= 10
