-- uses: movies_clean, genre_index, actor_index, crew_index, standard_candidates, standard_results
WITH checked AS (
    SELECT search_id AS detail, matched_names, matched_genres FROM standard_candidates WHERE search_id <> 'q3'
    UNION ALL
    SELECT search_id, matched_names, matched_genres FROM standard_results WHERE search_id = 'q3'
)
SELECT
    test,
    detail,
    count(matched_names) AS row_count,
    CAST(coalesce(sum(matched_names), 0) AS BIGINT) AS name_hits,
    CAST(coalesce(sum(matched_genres), 0) AS BIGINT) AS genre_hits
FROM (VALUES ('candidates', 'q1'), ('candidates', 'q2'), ('ranking', 'q3')) AS checks (test, detail)
LEFT JOIN checked USING (detail)
GROUP BY ALL
UNION ALL SELECT 'load', 'Movies', count(*), NULL, NULL FROM movies_clean
UNION ALL SELECT 'load', 'GenreIndex', count(*), NULL, NULL FROM genre_index
UNION ALL SELECT 'load', 'ActorIndex', count(*), NULL, NULL FROM actor_index
UNION ALL SELECT 'load', 'CrewIndex', count(*), NULL, NULL FROM crew_index
