SELECT group_name,
    string_agg(address, ';' ORDER BY address) FILTER (feed = 'roster' AND is_admin = 'true') AS group_admin,
    count(*) FILTER (feed = 'roster' AND is_admin = 'true') AS admin_count,
    count(DISTINCT employee_num) FILTER (feed = 'roster' AND is_member = 'true') AS member_count
FROM (SELECT *, concat(user_id, '@', email_domain) AS address FROM group_members)
WHERE group_name IS NOT NULL
GROUP BY ALL
