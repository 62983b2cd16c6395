-- The manifest lines that name a waiting customs CSV.
WITH manifests AS (
    SELECT *, regexp_split_to_array(replace(decode(file_bytes), '"', ''), '\r?\n') AS lines
    FROM (SELECT * REPLACE (if(folder = 'manifest', file_bytes, NULL) AS file_bytes) FROM drive_files)
), named AS (
    SELECT file_name AS manifest_name, modified_at AS loaded_at, generate_subscripts(lines, 1)::INT AS line_no,
        unnest(lines) AS csv_name
    FROM manifests
)
SELECT * FROM named
WHERE csv_name IN (SELECT file_name FROM drive_files WHERE folder = 'customs')
    AND csv_name ILIKE '%.csv' AND NOT starts_with(csv_name, '~$')
