WITH assessed AS (
    SELECT employee_num, worked AS worked_on, count(*) AS card_count, sum(hours)::DECIMAL(28, 2) AS hours, unnest([
        if(employee_num IS NULL, 'no employee', NULL),
        if(worked IS NULL, 'unreadable day', NULL),
        if(bool_or(hours IS NULL), 'unreadable hours', NULL),
        if(sum(hours) < 0, 'negative day', NULL),
        if(sum(hours) > 12 AND employee_num IS NOT NULL AND worked IS NOT NULL, 'overlong day', NULL)
    ]) AS problem
    FROM ${time_cards}
    GROUP BY employee_num, worked
)
SELECT * FROM assessed WHERE problem IS NOT NULL
