-- uses: keyed_roles
SELECT personId, min(name) AS name, count(DISTINCT name_norm) AS name_count, count(DISTINCT movieId) AS movie_count
FROM keyed_roles
GROUP BY personId
