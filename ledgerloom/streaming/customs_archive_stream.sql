SELECT file_name AS csv_name, modified_at AS landed_at, manifest_name,
    if(manifest_name IS NULL, NULL, greatest(loaded_at, modified_at)) AS archived_at
FROM drive_files
LEFT JOIN ${loaded_files} AS loaded ON loaded.csv_name = file_name
WHERE folder = 'customs' AND file_name ILIKE '%.csv' AND NOT starts_with(file_name, '~$')
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY loaded_at, manifest_name) = 1
