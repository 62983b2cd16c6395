WITH images AS (
    SELECT *, file_name IN (SELECT file_name FROM drive_files WHERE folder = 'subscription_out') AS found,
        'https://boards.example/views/Staff/' || dashboard || '?View=' || url_encode(view_name) AS link
    FROM ${subscription_export_matrix}
), bundles AS (
    SELECT entry_id, bool_and(found) AS complete, arg_min(file_name, dashboard_id) FILTER (NOT found) AS missing_file,
        list(file_name ORDER BY dashboard_id) AS files, arg_min(link, dashboard_id) AS footer,
        string_agg('<a href="' || link || '"><img src="cid:' || file_name || '"></a>', '<br>' ORDER BY dashboard_id)
            AS shown
    FROM images
    GROUP BY entry_id
), assessed AS (
    SELECT *,
        CASE
            WHEN count(DISTINCT entry_name) OVER (PARTITION BY slug) > 1 THEN 'collision'
            WHEN complete THEN 'ready'
            ELSE 'missing'
        END AS outcome
    FROM ${subscribed_views}
    LEFT JOIN bundles USING (entry_id)
), runs AS (
    SELECT *, unnest([DATE '2024-11-27', DATE '2024-11-28']) AS run_date FROM assessed
)
SELECT run_date, entry_id, outcome, missing_file,
    if(dayname(run_date) = 'Wednesday', wednesday_addr, to_addr) AS to_addr,
    'Staffing - ' || entry_name AS subject, files AS attachments, footer AS footer_url,
    concat('<html><body>', shown, '<p>You subscribe to <a href="', footer, '">',
        replace(replace(replace(subject, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
        '</a>.</p></body></html>') AS body_html
FROM runs
WHERE outcome = 'ready'
UNION ALL
SELECT run_date, entry_id, outcome, missing_file, 'support@mail.example',
    'Action Required:' || entry_name || '- Delivery Failed', [], NULL, concat_ws(': ', outcome, missing_file)
FROM runs
WHERE outcome != 'ready'
