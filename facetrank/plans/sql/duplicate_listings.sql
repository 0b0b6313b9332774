-- uses: movies_dedup
SELECT movieId, title_key, year, min(movieId) OVER alike AS group_id, count(*) OVER alike AS group_size
FROM (SELECT *, @name_key(title) AS title_key FROM movies_dedup)
WHERE title_key <> '' AND year IS NOT NULL
WINDOW alike AS (PARTITION BY title_key, year)
QUALIFY group_size > 1
