SELECT
    @integer(user_id) AS userId,
    @integer(movie_id) AS movieId,
    @decimal(raw.rating) AS rating,
    make_timestamp(CASE WHEN seconds BETWEEN -62135596800 AND 253402300799 THEN seconds END * 1000000) AS ts,
    raw
FROM (SELECT *, @integer(rated_epoch) AS seconds FROM raw_ratings) AS raw
