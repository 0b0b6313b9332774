-- uses: actor_index
SELECT name_norm, count(*) AS movie_count
FROM actor_index
WHERE name_norm <> ''
GROUP BY name_norm
HAVING 1000 * count(*) >= (SELECT count(*) FROM actor_index WHERE name_norm <> '')
