-- The table contenders, each search's rows scored against each other.
SELECT
    *,
    CASE WHEN n_names > 0 THEN matched_names / n_names ELSE 0 END AS name_match,
    CASE WHEN n_genres > 0 THEN matched_genres / n_genres ELSE 0 END AS genre_match,
    CASE WHEN lowest < highest THEN (vote_average - mean) / deviation ELSE 0 END AS rating_z,
    CASE WHEN year > first_year THEN (year - first_year) / (last_year - first_year) ELSE 0 END AS recency,
    0.45e0 * name_match + 0.35e0 * genre_match + 0.15e0 * rating_z + 0.05e0 * recency AS score
FROM contenders JOIN (
    SELECT
        search_id,
        avg(vote_average) AS mean,
        stddev_pop(vote_average) AS deviation,
        min(vote_average) AS lowest,
        max(vote_average) AS highest,
        min(year) AS first_year,
        max(year) AS last_year
    FROM contenders
    GROUP BY search_id
) USING (search_id)
