-- uses: logged_search_keys
WITH survivors AS (
    SELECT * REPLACE ({'query_id': search_id, 'must_match': must_match} AS search_id)
    FROM @over(matched_candidates, searches = logged_search_keys), unnest(['names', 'genres', 'both']) AS modes (must_match)
    WHERE (must_match = 'genres' OR matched_names = n_names) AND (must_match = 'names' OR matched_genres = n_genres)
)
SELECT search_id.query_id AS query_id, must_match, rank, score, movieId, title, year, explanation
FROM @over(best_contenders, contenders = survivors)
