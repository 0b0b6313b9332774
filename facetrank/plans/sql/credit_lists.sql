WITH cells AS (
    SELECT id, 'actor' AS role, cast_list AS cell FROM raw_credits
    UNION ALL
    SELECT id, 'crew', crew_list FROM raw_credits
)
SELECT @integer(id) AS movieId, role, cell, entries
FROM cells LEFT JOIN @over(list_entries, list_cells = cells) USING (cell)
