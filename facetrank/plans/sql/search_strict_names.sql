-- uses: movies_clean, keyed_roles
SELECT movieId, title, year, matched_cast, matched_crew
FROM movies_clean JOIN (
    SELECT
        movieId,
        count(DISTINCT name_norm) FILTER (role = 'actor') AS matched_cast,
        count(DISTINCT name_norm) FILTER (role = 'crew') AS matched_crew
    FROM keyed_roles
    WHERE name_norm IN ('ilvane quarrowen', 'tavrek dunmorrel')
    GROUP BY movieId
    HAVING count(DISTINCT name_norm) = 2
) USING (movieId)
