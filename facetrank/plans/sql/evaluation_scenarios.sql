-- Caching and broadcasting change how long a ranking takes, never what it finds.
-- uses: evaluation_run, search_top_k
SELECT
    'scenario' AS test,
    unnest(['plain', 'cached', 'cached_and_broadcast']) AS detail,
    row_count,
    name_hits,
    genre_hits,
    (SELECT coalesce(string_agg(printf('%d:%.9f', movieId, score), ' ' ORDER BY rank), '') FROM search_top_k) AS ranking
FROM evaluation_run
WHERE test = 'ranking'
