-- The export that a rebuild after the updates would start from.
WITH winners AS (
    SELECT *, @integer(id) AS movieId
    FROM credit_updates
    WHERE movieId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movieId ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT id, cast_list, crew_list FROM raw_credits ANTI JOIN winners ON @integer(raw_credits.id) = movieId
UNION ALL
SELECT id, cast_list, crew_list FROM winners
