-- uses: saved_search_scores
WITH rescored AS (
    SELECT * REPLACE (
        if(dropped = 'name_match', 0, 0.45e0) * name_match + if(dropped = 'genre_match', 0, 0.35e0) * genre_match
        + if(dropped = 'rating_z', 0, 0.15e0) * rating_z + if(dropped = 'recency', 0, 0.05e0) * recency AS score
    )
    FROM saved_search_scores, unnest(['none', 'name_match', 'genre_match', 'rating_z', 'recency']) AS variants (dropped)
)
SELECT search_id, dropped, @rank_within(search_id, dropped) AS rank, score, movieId FROM rescored QUALIFY rank <= k
