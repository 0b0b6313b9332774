-- uses: scored_contenders
SELECT *, concat(
    'Matches ', matched_names, '/', n_names, ' names (actor/crew), ', matched_genres, '/', n_genres, ' genres; rating ',
    CAST(round(CAST(CAST(vote_average AS VARCHAR) AS DECIMAL(38, 30)), 1) AS VARCHAR),
    ' (', coalesce(CAST(vote_count AS VARCHAR), 'null'), ' votes); ', coalesce(CAST(year AS VARCHAR), 'null'),
    ' | hits: actors=', matched_actors, ' crew=', matched_crew
) AS explanation
FROM (SELECT *, @rank_within(search_id) AS rank FROM scored_contenders QUALIFY rank <= k)
