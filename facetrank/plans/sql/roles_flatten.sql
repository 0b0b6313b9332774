-- uses: credit_entries
SELECT movieId, personId, min(name) OVER merged AS name, role, "character", job, department
FROM credit_entries
WINDOW merged AS (PARTITION BY movieId, personId, role, "character")
QUALIFY row_number() OVER (merged ORDER BY job, department) = 1
