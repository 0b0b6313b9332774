-- uses: logged_terms, actor_index
WITH known AS (
    SELECT name_norm AS suggestion, count(*) AS movie_count FROM actor_index WHERE name_norm <> '' GROUP BY ALL
),
missed AS (
    SELECT term, count(*) AS request_count
    FROM logged_terms ANTI JOIN known ON term = suggestion
    WHERE term_kind = 'name'
    GROUP BY ALL
)
SELECT
    term,
    suggestion,
    CAST(row_number() OVER (PARTITION BY term ORDER BY movie_count DESC, suggestion) AS INT) AS rank,
    request_count,
    movie_count
-- DuckDB's distance counts bytes, so it only narrows the pairs down.
FROM missed JOIN known ON levenshtein(term, suggestion) <= 4
WHERE list_bool_or(list_transform(
    range(length(term) + 1),
    lambda same: left(term, same) = left(suggestion, same) AND (
        substr(term, same + 2) IN (substr(suggestion, same + 1), substr(suggestion, same + 2))
        OR substr(term, same + 1) = substr(suggestion, same + 2)
    )
))
