-- uses: ratings_current
WITH likes AS (
    SELECT userId, movieId, count(*) OVER (PARTITION BY movieId) AS fans FROM ratings_current WHERE rating >= 4
),
pairs AS (
    SELECT
        a.movieId,
        b.movieId AS other_id,
        count(*) AS shared_fans,
        count(*) / (a.fans + b.fans - count(*)) AS similarity
    FROM likes AS a JOIN likes AS b ON a.userId = b.userId AND a.movieId <> b.movieId
    GROUP BY a.movieId, b.movieId, a.fans, b.fans
    HAVING count(*) >= 3
)
SELECT
    movieId,
    CAST(row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, other_id) AS INT) AS rank,
    other_id,
    shared_fans,
    similarity
FROM pairs
QUALIFY rank <= 10
