-- uses: roles_flatten
SELECT DISTINCT personId, movieId FROM roles_flatten
