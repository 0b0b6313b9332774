-- uses: standard_candidates
SELECT movieId, title, name_match, genre_match, rating_z, recency, score FROM standard_candidates WHERE search_id = 'q3'
