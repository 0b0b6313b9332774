-- uses: logged_terms
SELECT
    request_day,
    term_kind,
    CAST(row_number() OVER (PARTITION BY request_day, term_kind ORDER BY count(*) DESC, term) AS INT) AS rank,
    term,
    count(*) AS request_count
FROM logged_terms
GROUP BY request_day, term_kind, term
QUALIFY rank <= 5
