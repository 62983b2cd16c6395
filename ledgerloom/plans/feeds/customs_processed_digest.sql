SELECT file_name AS manifest_name, count(csv_name) AS file_count,
    coalesce(
        'Following Files have been Processed and Archived Successfully: '
            || string_agg(chr(10) || csv_name, '' ORDER BY line_no),
        'No Files have been Processed or Archived.'
    ) AS body
FROM drive_files
LEFT JOIN ${loaded_files} AS loaded ON loaded.manifest_name = file_name
WHERE folder = 'manifest'
GROUP BY file_name
