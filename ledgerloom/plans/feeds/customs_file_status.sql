WITH workbooks AS (
    SELECT file_name AS workbook_name, modified_at, unnest([1, 2]) AS choice,
        unnest([
            if(file_name LIKE '%.xlsx' AND file_name NOT ILIKE '%.xlsx.xlsx', file_name[:-6], file_name),
            file_name[:-6]
        ]) || '.csv' AS csv_name
    FROM drive_files
    WHERE folder = 'customs' AND file_name ILIKE '%.xlsx' AND NOT starts_with(file_name, '~$')
)
SELECT workbook_name, csv_name,
    CASE
        WHEN csv_name IN (SELECT csv_name FROM ${loaded_files}) THEN 'loaded'
        WHEN csv_name IN (SELECT file_name FROM drive_files WHERE folder = 'customs') THEN 'converted'
        ELSE 'landed'
    END AS stage,
    (DATE '2024-11-29' - modified_at::DATE)::INT AS age_days
FROM workbooks
QUALIFY row_number() OVER (PARTITION BY workbook_name ORDER BY stage != 'loaded', stage = 'landed', choice) = 1
