SELECT group_name, group_admin, entry.employee_num,
    concat(member.first_name, ' ', member.last_name) AS member_name,
    concat(manager.first_name, ' ', manager.last_name) AS manager_name,
    (DATE '2024-11-29' - created_at::DATE)::INT AS age_days,
    CASE age_days
        WHEN 1 THEN 'Please ensure they have been removed within the next 24 hours.'
        WHEN 2 THEN 'Please take action and remove them ASAP.'
        WHEN 3 THEN 'This is the last call to remove them from the group.'
        ELSE 'Remove them immediately and have justification prepared.'
    END AS action_text
FROM group_members AS entry
JOIN ${group_admin_lists} USING (group_name)
JOIN employees AS member ON member.employee_num = entry.employee_num
JOIN employees AS manager ON manager.employee_num = member.supervisor_num
WHERE feed = 'intake' AND is_member = 'true' AND employee_type != 'Account' AND age_days >= 1
    AND group_name IN (SELECT entry_name FROM burst_lists WHERE list_name = 'access')
