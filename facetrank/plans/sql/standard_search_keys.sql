WITH standard (search_id, actors, genres, top_k) AS (
    VALUES
        ('q1', 'Ilvane Quarrowen', 'Drama', 10),
        ('q2', 'Ilvane Quarrowen, Tavrek Dunmorrel', 'Drama, Romance, Comedy', 10),
        ('q3', 'Ilvane Quarrowen, Tavrek Dunmorrel', 'Drama, Romance', 10)
)
FROM @over(search_keys, typed_searches = standard)
