WITH needs AS (
    SELECT DISTINCT entry_id, file_name, modified_at
    FROM ${subscription_export_matrix}
    LEFT JOIN (FROM drive_files WHERE folder = 'subscription_out') USING (file_name)
)
SELECT entry_id, entry_name, count(modified_at)::INT AS found_count,
    coalesce(list(file_name ORDER BY file_name) FILTER (file_name IS NOT NULL AND modified_at IS NULL), [])
        AS missing_files,
    if(count(modified_at) = count(*), max(modified_at), NULL) AS ready_at
FROM ${subscribed_views}
LEFT JOIN needs USING (entry_id)
GROUP BY entry_id, entry_name
