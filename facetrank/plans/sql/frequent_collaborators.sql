-- uses: appearances
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY personId) AS movies FROM appearances)
SELECT
    a.personId AS person_a,
    b.personId AS person_b,
    count(*) AS shared_movies,
    count(*) / (a.movies + b.movies - count(*)) AS overlap
FROM sized AS a JOIN sized AS b ON a.movieId = b.movieId AND a.personId < b.personId
GROUP BY a.personId, b.personId, a.movies, b.movies
HAVING count(*) >= 3
