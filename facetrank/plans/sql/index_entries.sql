-- uses: genre_pairs, actor_index, crew_index
SELECT 'GenreIndex' AS index_name, genre AS term, movieId FROM genre_pairs
UNION ALL SELECT 'ActorIndex', name_norm, movieId FROM actor_index
UNION ALL SELECT 'CrewIndex', name_norm, movieId FROM crew_index
