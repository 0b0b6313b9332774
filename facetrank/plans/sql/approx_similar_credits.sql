-- uses: appearances
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY movieId) AS people FROM appearances QUALIFY people >= 3)
SELECT
    a.movieId AS movie_a,
    b.movieId AS movie_b,
    count(*) AS shared_people,
    count(*) / (a.people + b.people - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.personId = b.personId AND a.movieId < b.movieId
GROUP BY a.movieId, b.movieId, a.people, b.people
HAVING 5 * count(*) >= 3 * (a.people + b.people - count(*))
