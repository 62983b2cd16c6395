WITH RECURSIVE staff AS (
    SELECT employee_num AS member, supervisor_num AS boss, coalesce(sum(hours), 0) AS hours
    FROM employees LEFT JOIN ${time_cards} USING (employee_num)
    GROUP BY ALL
), organisation (head, member) AS (
    SELECT member, member FROM staff
    UNION
    SELECT head, staff.member FROM organisation JOIN staff ON boss = organisation.member
)
SELECT head AS employee_num, count(*) FILTER (boss = head AND member != head) AS direct_reports, count(*) AS org_size,
    (sum(hours) FILTER (member = head))::DECIMAL(28, 2) AS own_hours, sum(hours)::DECIMAL(28, 2) AS org_hours
FROM organisation
JOIN staff USING (member)
GROUP BY head
