-- The cells of each record of each delivered file; record 1 is the header.
WITH lines AS (
    SELECT file_name, file_kind, list_filter(
        regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+'),
        lambda record: record <> chr(13)
    ) AS records
    FROM export_files
)
SELECT file_name, file_kind, record_no, list_transform(
    regexp_extract_all(',' || regexp_replace(record, '\r$', ''), ',((?:"[^"]*")+|[^,]*)', 1),
    lambda cell: nullif(CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
) AS cells
FROM (SELECT file_name, file_kind, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM lines)
