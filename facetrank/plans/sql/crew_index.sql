-- uses: keyed_roles
SELECT name, name_norm, movieId, job, department
FROM keyed_roles
WHERE role = 'crew'
QUALIFY row_number() OVER (PARTITION BY movieId, name_norm ORDER BY job, department, name) = 1
