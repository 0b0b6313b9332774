-- The keys of the table typed_searches.
SELECT
    * EXCLUDE (actors, genres, top_k),
    list_transform(@comma_list(actors), lambda piece: @name_key(piece)) AS name_keys,
    list_transform(@comma_list(genres), lambda piece: @capitalised(piece)) AS genre_keys,
    CAST(len(name_keys) AS INT) AS n_names,
    CAST(len(genre_keys) AS INT) AS n_genres,
    coalesce(top_k, 10) AS k
FROM typed_searches
