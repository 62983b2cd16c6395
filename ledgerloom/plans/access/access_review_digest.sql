WITH shown AS (
    SELECT *, list_transform([member_name, manager_name, age_days::VARCHAR, action_text],
        lambda cell: replace(replace(replace(cell, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')) AS cells
    FROM ${access_review}
), digests AS (
    SELECT group_name, count(*) AS member_count,
        coalesce(replace(max(group_admin), '@labs.example', '@mail.example'), 'support@mail.example') AS to_addr,
        'Action Required: Remove Member(s) from ' || group_name AS subject,
        '<table><tr><th>Member</th><th>Manager</th><th>No of Days</th><th>Action Required</th></tr>'
            || string_agg('<tr><td>' || array_to_string(cells, '</td><td>') || '</td></tr>', ''
                ORDER BY age_days DESC, member_name, manager_name)
            || '</table>' AS table_html
    FROM shown
    GROUP BY group_name
)
SELECT *, concat('<html><body><h3>Please remove these members from <a href="https://groups.example/members?group=',
    url_encode(group_name), '">', replace(replace(replace(group_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
    '</a></h3>', table_html, '</body></html>') AS body_html
FROM digests
