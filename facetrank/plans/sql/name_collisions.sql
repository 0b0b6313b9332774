-- uses: keyed_roles
SELECT
    name_norm,
    list_sort(list(DISTINCT personId)) AS person_ids,
    count(DISTINCT movieId) AS movie_count,
    count(DISTINCT movieId) FILTER (bearers > 1) AS merged_movies
FROM (SELECT *, count(DISTINCT personId) OVER (PARTITION BY name_norm, movieId) AS bearers FROM keyed_roles)
WHERE name_norm <> ''
GROUP BY name_norm
HAVING count(DISTINCT personId) > 1
