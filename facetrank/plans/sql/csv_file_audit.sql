-- uses: delivered_records, delivered_headers
SELECT
    file_name,
    count(cells) AS record_count,
    count(*) FILTER (len(cells) < len(header)) AS short_records,
    count(*) FILTER (len(cells) > len(header)) AS long_records,
    list_filter(CASE file_kind
        WHEN 'movies' THEN ['id', 'title', 'release_date', 'genres', 'vote_average', 'vote_count']
        WHEN 'credits' THEN ['id', 'cast', 'crew']
        WHEN 'ratings' THEN ['userId', 'movieId', 'rating', 'timestamp']
        ELSE []
    END, lambda needed: NOT list_contains(coalesce(header, []), lower(needed))) AS missing_columns
FROM export_files
LEFT JOIN delivered_headers USING (file_name)
LEFT JOIN (SELECT file_name, cells FROM delivered_records WHERE record_no > 1) USING (file_name)
GROUP BY file_name, file_kind, header
