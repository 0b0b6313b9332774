-- uses: keyed_roles
SELECT name, name_norm, movieId, "character"
FROM keyed_roles
QUALIFY row_number() OVER (PARTITION BY movieId, name_norm ORDER BY "character", name) = 1
