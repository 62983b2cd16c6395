WITH teams AS (
    SELECT *, row_number() OVER (PARTITION BY leader ORDER BY source_file, row_ord) AS place
    FROM subleader_export
    WHERE leader IN (SELECT entry_name FROM burst_lists WHERE list_name = 'timecard')
), leaders AS (
    SELECT 'timecard' AS list_name, leader, replace(period_label, 'Week Ending - ', 'Week Ending-') AS period_label
    FROM teams
    WHERE place = 1
), boards AS (
    SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY entry_id) AS place
    FROM dashboards
    WHERE dashboard IS NOT NULL
), pages AS (
    SELECT leader, 2 AS section, place, 'TeamDetail' AS dashboard, sub_leader FROM teams
    UNION ALL
    SELECT leader, if(place = 1, 1, 3), place, dashboard, NULL FROM leaders JOIN boards USING (list_name)
)
SELECT leader, (row_number() OVER (PARTITION BY leader ORDER BY section, place))::INT AS page_no, dashboard, sub_leader,
    period_label,
    concat('/views/Hours/', dashboard, '.pdf?L2=',
        replace(replace(leader || if(section = 2, concat('&L3=', sub_leader), ''), ',', ''), ' ', '%20')) AS url
FROM pages
JOIN leaders USING (leader)
