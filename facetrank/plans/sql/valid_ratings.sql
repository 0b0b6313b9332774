-- uses: ratings_load
FROM ratings_load WHERE userId IS NOT NULL AND movieId IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5
