-- Every candidate for every row of the table searches.
-- uses: movies_clean, genre_pairs, actor_index, crew_index
WITH names AS (SELECT DISTINCT search_id, unnest(name_keys) AS name_norm FROM searches),
wanted_genres AS (SELECT DISTINCT search_id, unnest(genre_keys) AS genre FROM searches),
hits AS (
    SELECT search_id, movieId, count(DISTINCT name_norm) AS names, count(actor) AS actors, count(crew) AS crew,
        count(genre) AS genres
    FROM (
        SELECT search_id, movieId, name_norm, 1 AS actor FROM names JOIN actor_index USING (name_norm)
        UNION ALL BY NAME SELECT search_id, movieId, name_norm, 1 AS crew FROM names JOIN crew_index USING (name_norm)
        UNION ALL BY NAME SELECT search_id, movieId, genre FROM wanted_genres JOIN genre_pairs USING (genre)
    )
    GROUP BY ALL
)
SELECT
    pairs.*,
    coalesce(hits.genres, 0) AS matched_genres,
    coalesce(hits.names, 0) AS matched_names,
    coalesce(hits.actors, 0) AS matched_actors,
    coalesce(hits.crew, 0) AS matched_crew
FROM (
    SELECT search_id, n_names, n_genres, k, movies_clean.* FROM searches, movies_clean WHERE movieId IS NOT NULL
) AS pairs
LEFT JOIN hits USING (search_id, movieId)
