-- uses: genre_lists
WITH named AS (SELECT cell, list_transform(entries, lambda entry: entry ->> 'name') AS names FROM genre_lists)
SELECT
    @integer(id) AS movieId,
    title,
    TRY_CAST(regexp_extract(release_date, '^\d{4}') AS INT) AS year,
    list_transform(names, lambda name: @capitalised(name)) AS genres,
    @decimal(raw.vote_average) AS vote_average,
    @integer(raw.vote_count) AS vote_count,
    raw
FROM raw_movies AS raw LEFT JOIN named ON cell = raw.genres
