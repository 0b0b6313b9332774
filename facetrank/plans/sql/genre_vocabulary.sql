-- uses: genre_lists
WITH listed AS (
    SELECT entry -> 'id' AS id, entry ->> 'name' AS name
    FROM (SELECT unnest(entries) AS entry FROM raw_movies JOIN genre_lists ON cell = genres)
)
SELECT genre_id, genre, count(*) AS entry_count, count(DISTINCT name) AS spelling_count
FROM (SELECT @bare_integer(id) AS genre_id, @capitalised(name) AS genre, name FROM listed)
GROUP BY genre_id, genre
