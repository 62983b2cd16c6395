SELECT coalesce(leader_l2, '-') AS leader_l2, coalesce(leader_l3, '-') AS leader_l3, week_ending,
    count(DISTINCT employee_num) AS employee_count,
    coalesce(sum(hours) FILTER (task_category = 'Run'), 0)::DECIMAL(28, 2) AS run_hours,
    coalesce(sum(hours) FILTER (task_category = 'Project'), 0)::DECIMAL(28, 2) AS project_hours,
    coalesce(sum(hours) FILTER (task_category = 'Admin'), 0)::DECIMAL(28, 2) AS admin_hours,
    coalesce(sum(hours) FILTER (task_category = 'Absence'), 0)::DECIMAL(28, 2) AS absence_hours,
    coalesce(sum(hours) FILTER (coalesce(task_category, '') NOT IN ('Run', 'Project', 'Admin', 'Absence')), 0)
        ::DECIMAL(28, 2) AS other_hours,
    coalesce(sum(hours), 0)::DECIMAL(28, 2) AS total_hours,
    coalesce(sum(hours) FILTER (chg_dept != home_dept), 0)::DECIMAL(28, 2) AS cross_charged_hours
FROM ${time_cards}
WHERE worked IS NOT NULL
GROUP BY ALL
