-- uses: delivered_records
SELECT file_name, list_transform(cells, lambda cell: lower(cell)) AS header FROM delivered_records WHERE record_no = 1
