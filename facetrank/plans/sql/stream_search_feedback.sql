WITH choices AS (
    SELECT query_id, @integer(movie_id) AS movieId, reacted_at FROM search_feedback WHERE chosen AND movieId IS NOT NULL
)
SELECT asked.query_id, movieId, min(epoch_us(reacted_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds
FROM search_requests AS asked
LEFT JOIN choices
    ON choices.query_id = asked.query_id AND reacted_at BETWEEN requested_at AND requested_at + INTERVAL 30 MINUTE
GROUP BY ALL
