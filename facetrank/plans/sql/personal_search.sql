-- uses: user_genre_profiles, unmatched_scores, genre_pairs, ratings_current
WITH tastes AS (
    SELECT userId, list(genre ORDER BY liked_count DESC, genre)[:2] AS favourites
    FROM user_genre_profiles
    WHERE liked_count > 0
    GROUP BY userId
),
scores AS (
    SELECT * REPLACE (0.35e0 * len(list_intersect(favourites, coalesce(genres, []))) / len(favourites) + score AS score)
    FROM (SELECT DISTINCT favourites FROM tastes), (
        FROM unmatched_scores
        LEFT JOIN (SELECT movieId, list(genre) AS genres FROM genre_pairs GROUP BY ALL) USING (movieId)
    )
)
SELECT userId, @rank_within(userId) AS rank, score, movieId
FROM tastes JOIN scores USING (favourites) ANTI JOIN ratings_current USING (userId, movieId)
QUALIFY rank <= 10
