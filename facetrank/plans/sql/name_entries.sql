-- uses: keyed_roles
SELECT name_norm, movieId, bool_or(role = 'crew') AS in_crew FROM keyed_roles GROUP BY ALL
