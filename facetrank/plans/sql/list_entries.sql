-- Each distinct `cell` of the table list_cells, with its entries as JSON values; null if it is unreadable.
WITH as_json AS (
    SELECT cell, array_to_string(list_transform(
        regexp_extract_all(cell, $$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^'"]+|['"]$$),
        lambda token: CASE
            WHEN length(token) > 1 AND token[1] IN ('''', '"') THEN '"' || coalesce(array_to_string(list_transform(
                regexp_extract_all(token[2:-2], $$\\.|"|[^\\"]+$$),
                lambda piece: CASE piece WHEN '\x' THEN '\u00' WHEN '\''' THEN '''' WHEN '"' THEN '\"' ELSE piece END
            ), ''), '') || '"'
            ELSE replace(replace(replace(token, 'None', 'null'), 'True', 'true'), 'False', 'false')
        END
    ), '') AS text
    FROM (SELECT DISTINCT cell FROM list_cells)
)
SELECT cell, CASE json_type(parsed) WHEN 'ARRAY' THEN parsed -> '$[*]' WHEN 'OBJECT' THEN [parsed] END AS entries
FROM (SELECT cell, TRY_CAST(text AS JSON) AS parsed FROM as_json)
