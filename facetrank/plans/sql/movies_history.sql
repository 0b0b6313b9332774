-- uses: movies_clean
WITH counting AS (
    SELECT *, @integer(id) AS changed_id
    FROM movie_updates
    WHERE changed_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY changed_id, changed_at ORDER BY update_id DESC) = 1
),
ended AS (SELECT *, lead(changed_at) OVER (PARTITION BY changed_id ORDER BY changed_at) AS valid_to FROM counting)
SELECT
    *,
    CAST(NULL AS BIGINT) AS update_id,
    CAST(NULL AS TIMESTAMP) AS valid_from,
    (SELECT min(changed_at) FROM counting WHERE changed_id = movieId) AS valid_to
FROM movies_clean
UNION ALL
SELECT * EXCLUDE (raw), raw.update_id, raw.changed_at, raw.valid_to
FROM @over(typed_movies, raw_movies = ended)
WHERE vote_average BETWEEN 0 AND 10 AND NOT raw.is_deleted
