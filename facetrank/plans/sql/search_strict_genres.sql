-- uses: movies_clean, genre_pairs
FROM movies_clean
WHERE movieId IN (SELECT movieId FROM genre_pairs WHERE genre = 'Drama')
    AND movieId IN (SELECT movieId FROM genre_pairs WHERE genre = 'Romance')
