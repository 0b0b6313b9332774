-- uses: logged_results
SELECT search_id AS query_id, rank, score, movieId, title, year, explanation FROM logged_results
