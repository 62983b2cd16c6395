WITH usable AS (
    SELECT * FROM group_members WHERE group_name IS NOT NULL AND employee_num IS NOT NULL
), roster AS (
    SELECT group_name, employee_num, min(created_at) AS since, true AS known
    FROM usable
    WHERE feed = 'roster' AND is_member = 'true'
    GROUP BY group_name, employee_num
), changes AS (
    SELECT * FROM usable
    WHERE feed = 'intake' AND is_member IN ('true', 'false')
    QUALIFY row_number() OVER (PARTITION BY group_name, employee_num ORDER BY created_at DESC NULLS LAST, is_member) = 1
)
SELECT group_name, employee_num, if(known, since, created_at) AS member_since,
    CASE WHEN is_member IS NULL THEN 'unchanged' WHEN known THEN 'confirmed' ELSE 'added' END AS change_kind
FROM roster
FULL JOIN changes USING (group_name, employee_num)
WHERE is_member IS DISTINCT FROM 'false'
