-- uses: roles_flatten
SELECT *, @name_key(name) AS name_norm FROM roles_flatten
