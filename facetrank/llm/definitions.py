"""Brute-force DuckDB reference queries for some of the jobs in `facetrank.llm.jobs`. Input ids must be unique."""

REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), windows AS (
    SELECT doc_id, start, bytes[start + 1:start + 50] AS piece
    FROM (SELECT doc_id, bytes, unnest(range(octet_length(bytes) - 49)) AS start FROM texts)
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY piece) < doc_id
), steps AS (
    SELECT doc_id, start, lag(start + 50) OVER (PARTITION BY doc_id ORDER BY start) AS covered FROM repeats
), cuts AS (
    SELECT doc_id,
        list([coalesce(covered, 0), start] ORDER BY start) FILTER (covered IS NULL OR covered < start) AS gaps,
        max(start) + 50 AS tail
    FROM steps GROUP BY doc_id
), remains AS (
    SELECT doc_id, octet_length(bytes) AS n_bytes, coalesce(len(gaps), 0) AS n_spans,
        unhex(concat(
            array_to_string(list_transform(gaps, lambda gap: hex(bytes[gap[1] + 1:gap[2]])), ''),
            hex(bytes[coalesce(tail, 0) + 1:])
        )) AS kept
    FROM texts LEFT JOIN cuts USING (doc_id)
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256 FROM remains
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), records AS (
    SELECT *,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM records
"""

NEAR_DUPLICATE_CLUSTERS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM placed QUALIFY place >= least(n_words, 5)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON member = links.doc_id
)
SELECT doc_id, min(member) AS class_id, count(*) AS class_size,
    (SELECT count(*) FROM links WHERE links.doc_id = reachable.doc_id) AS n_links
FROM reachable GROUP BY doc_id
"""

EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
        AND len(list_filter(embedding, lambda value: value <> 0)) > 0
), distances AS (
    SELECT query.vec_id AS query_id, candidate.vec_id, list_distance(query.vector, candidate.vector) AS score
    FROM usable query JOIN usable candidate
        ON len(query.vector) = len(candidate.vector) AND query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS INT) AS rank, vec_id, score
FROM distances QUALIFY rank <= 10
"""
