-- uses: logged_search_keys, logged_results
WITH relevant AS (
    SELECT DISTINCT query_id AS search_id, @integer(movie_id) AS movieId
    FROM search_feedback
    WHERE chosen AND movieId IS NOT NULL
)
SELECT
    search_id AS query_id,
    count(*) AS relevant_count,
    count(rank) AS hit_count,
    count(rank) / count(*) AS recall,
    coalesce(1 / min(rank), 0) AS reciprocal_rank,
    coalesce(sum(1 / log2(rank + 1)), 0)
        / list_sum(list_transform(range(least(k, count(*))), lambda place: 1 / log2(place + 2))) AS ndcg
FROM relevant
JOIN logged_search_keys USING (search_id)
LEFT JOIN (SELECT search_id, movieId, min(rank) AS rank FROM logged_results GROUP BY ALL) USING (search_id, movieId)
WHERE k >= 1
GROUP BY search_id, k
