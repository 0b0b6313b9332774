-- uses: standard_candidates
SELECT
    movieId, matched_genres, matched_names, matched_actors, matched_crew,
    title, year, genres, vote_average, vote_count
FROM standard_candidates
WHERE search_id = 'q2'
