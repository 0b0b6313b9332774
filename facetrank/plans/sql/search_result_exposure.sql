-- uses: logged_results
SELECT
    movieId,
    count(*) AS appearances,
    count(DISTINCT search_id) AS request_count,
    count(*) FILTER (rank = 1) AS first_places,
    avg(rank) AS mean_rank,
    count(*) FILTER (n_names + n_genres > 0 AND matched_names = 0 AND matched_genres = 0) AS unmatched_appearances
FROM logged_results
GROUP BY movieId
