-- uses: standard_results
SELECT rank, score, movieId, title, year, explanation FROM standard_results WHERE search_id = 'q3'
