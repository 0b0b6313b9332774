-- uses: credit_lists, listed_credits, credit_entries, roles_flatten
SELECT
    role,
    (SELECT count(*) FROM credit_lists WHERE role = side.role) AS cell_count,
    (SELECT count(*) FROM credit_lists WHERE role = side.role AND cell IS NULL) AS null_cells,
    (SELECT count(cell) FROM credit_lists WHERE role = side.role AND entries IS NULL) AS unreadable_cells,
    (SELECT count(*) FROM credit_lists WHERE role = side.role AND len(entries) = 0) AS empty_cells,
    (SELECT count(*) FROM listed_credits WHERE role = side.role) AS entry_count,
    (SELECT count(*) FROM listed_credits WHERE role = side.role AND movieId IS NULL) AS bad_movie_entries,
    (SELECT count(movieId) FROM listed_credits WHERE role = side.role AND (personId IS NULL OR name IS NULL))
        AS bad_person_entries,
    (SELECT count(*) FROM credit_entries WHERE role = side.role)
        - (SELECT count(*) FROM roles_flatten WHERE role = side.role) AS merged_entries,
    (SELECT count(*) FROM roles_flatten WHERE role = side.role) AS kept_roles
FROM (VALUES ('actor'), ('crew')) AS side (role)
