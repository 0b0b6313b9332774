-- uses: credit_lists
WITH fields AS (
    SELECT
        *,
        entry -> 'id' AS id,
        entry ->> 'name' AS raw_name,
        entry -> 'order' AS billing,
        entry -> 'cast_id' AS cast_number,
        entry -> 'gender' AS gender_code
    FROM (SELECT movieId, role, unnest(entries) AS entry FROM credit_lists)
)
SELECT
    movieId,
    @bare_integer(id) AS personId,
    @capitalised(raw_name) AS name,
    role,
    CASE role WHEN 'actor' THEN entry ->> 'character' END AS "character",
    CASE role WHEN 'crew' THEN entry ->> 'job' END AS job,
    CASE role WHEN 'crew' THEN entry ->> 'department' END AS department,
    CASE role WHEN 'actor' THEN TRY_CAST(@bare_integer(billing) AS INT) END AS billing_order,
    CASE role WHEN 'actor' THEN @bare_integer(cast_number) END AS cast_id,
    entry ->> 'credit_id' AS credit_id,
    TRY_CAST(@bare_integer(gender_code) AS INT) AS gender,
    entry ->> 'profile_path' AS profile_path
FROM fields
