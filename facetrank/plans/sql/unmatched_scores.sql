-- Every candidate's score for a search that it does not match.
-- uses: movies_clean
WITH unmatched AS (
    SELECT *, 0 AS search_id, 0 AS n_names, 0 AS n_genres, 0 AS matched_names, 0 AS matched_genres
    FROM movies_clean
    WHERE movieId IS NOT NULL
)
SELECT movieId, title, year, vote_count, score FROM @over(scored_contenders, contenders = unmatched)
