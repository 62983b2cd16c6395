SELECT regexp_replace(leader_l2, '\PL', '', 'g') || '.xlsx' AS file_name,
    row_number() OVER (
        PARTITION BY leader_l2 ORDER BY task_category DESC NULLS LAST, leader_l3, employee_name, source_file, row_ord
    ) AS line_no,
    leader_l1, leader_l2, leader_l3, supervisor_name, employee_num, employee_name AS full_name, email_addr, month_id,
    time_card_dt, adj_time_card_date AS adj_time_card_dt, task_category, task_sub_category, tasks, time_card_cd,
    chg_dept, home_dept, project, hours
FROM ${time_cards}
WHERE leader_l2 IN (SELECT entry_name FROM burst_lists WHERE list_name = 'timecard')
    AND leader_l2 IN (SELECT leader FROM subleader_export)
