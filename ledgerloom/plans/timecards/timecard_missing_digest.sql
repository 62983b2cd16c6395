WITH staff AS (
    SELECT *, concat(first_name, ' ', last_name) AS name FROM employees
), booked AS (
    SELECT employee_num FROM ${time_cards} WHERE week_ending = '2024-11-24'
)
SELECT boss.employee_num AS supervisor_num, boss.name AS supervisor_name, count(*) AS missing_count,
    '<ul>' || string_agg(
        '<li>' || replace(replace(replace(staff.name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</li>',
        '' ORDER BY staff.name) || '</ul>' AS list_html
FROM staff
ANTI JOIN booked USING (employee_num)
JOIN staff AS boss ON boss.employee_num = staff.supervisor_num
GROUP BY ALL
